-- The network panel with its capped rates.
SELECT *, CASE WHEN den = 0 THEN 0 WHEN num / den > 1 THEN 1 ELSE num / den END AS p_ind_ach
FROM group_panel
