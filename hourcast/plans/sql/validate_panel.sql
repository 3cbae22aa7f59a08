-- with: series_hours, sliding_windows
SELECT h.unique_id, count(*) FILTER (NOT filled) AS n_rows, count(*) FILTER (filled) AS missing_hours,
       count(DISTINCT y) = 1 AS constant_y,
       count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'validation') AS n_validation,
       count(*) FILTER (split = 'test') AS n_test
FROM series_hours h LEFT JOIN sliding_windows w ON h.unique_id = w.unique_id AND h.ds = w.cutoff
GROUP BY h.unique_id
