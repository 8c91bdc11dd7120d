-- The distinct hierarchy rows.
SELECT DISTINCT * FROM build_organisation
