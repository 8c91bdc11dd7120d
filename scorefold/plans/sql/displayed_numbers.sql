-- The number behind each well-formed text of the local returns and the scheme's budgets.
SELECT DISTINCT shown, regexp_replace(shown, '[ ,%]', '', 'g')::DOUBLE / if(contains(shown, '%'), 100, 1) AS number
FROM (SELECT unnest([num_text, den_text, pca_text, target_text]) AS shown FROM local_returns
      UNION ALL SELECT budget_2324 FROM scheme_info)
WHERE regexp_full_match(shown, ' *-?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?%? *')
