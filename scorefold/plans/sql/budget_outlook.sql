-- Each indicator's money in the last period against the scheme's budget.
SELECT ind_cd, ach_date, sum(payout) AS payout, sum(budget) AS budget, sum(fact.payout_proj) AS payout_proj,
       sum(fact.payout_proj) FILTER (p_ind_ach IS NULL) AS imputed_payout_proj,
       number AS scheme_budget, sum(fact.payout_proj) / nullif(number, 0) AS budget_use
FROM latest_performance AS fact
LEFT JOIN displayed_numbers ON shown = budget_2324
GROUP BY ind_cd, ach_date, number
