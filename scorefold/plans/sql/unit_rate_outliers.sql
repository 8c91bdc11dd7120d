-- Practice rates by their distance from the median, in median deviations.
WITH centred AS (
    SELECT ach_date, gp_cd, ncd_cd, num / den AS unit_rate,
           median(num / den) OVER (PARTITION BY ach_date, ncd_cd) AS median_rate
    FROM unit_measures
    WHERE num IS NOT NULL AND den > 0
)
SELECT *, 0.6745 * (unit_rate - median_rate) / nullif(median_deviation, 0) AS score
FROM (SELECT *, median(abs(unit_rate - median_rate)) OVER (PARTITION BY ach_date, ncd_cd) AS median_deviation
      FROM centred)
WHERE abs(score) > 3.5
