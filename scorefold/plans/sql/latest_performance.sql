-- The last period of the performance fact, with each indicator's points, their value and its budget.
SELECT *
FROM fact_performance
JOIN (SELECT ind_cd, pts, pt_val, budget_2324 FROM dim_scheme_info) USING (ind_cd)
QUALIFY ach_date = max(ach_date) OVER ()
