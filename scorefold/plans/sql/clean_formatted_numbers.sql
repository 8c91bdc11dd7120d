-- The local returns with their texts as numbers.
SELECT return_id, gp_cd, ind_cd,
       (SELECT number FROM displayed_numbers WHERE shown = num_text) AS num,
       (SELECT number FROM displayed_numbers WHERE shown = den_text) AS den,
       (SELECT number FROM displayed_numbers WHERE shown = pca_text) AS pca,
       (SELECT number FROM displayed_numbers WHERE shown = target_text) AS target_rate
FROM local_returns
