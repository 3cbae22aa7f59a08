-- with: training_rows
SELECT unique_id, count(*) AS n_rows, avg(y) AS y_center, if(count(DISTINCT y) = 1, 1, stddev_samp(y)) AS y_scale
FROM training_rows
GROUP BY unique_id
