-- with: training_rows
SELECT covariate, count(*) AS n_rows, avg(value) AS mean, if(stddev_pop(value) < 1e-9, 1, stddev_pop(value)) AS scale
FROM (UNPIVOT training_rows ON COLUMNS(* EXCLUDE (unique_id, ds, filled, y)) INTO NAME covariate VALUE value)
GROUP BY covariate
