-- The mapped rows of the three scored types.
SELECT * EXCLUDE (fix_type, submit_date) FROM mapped_submissions WHERE measure_type IN ('NUM', 'DEN', 'PCA')
