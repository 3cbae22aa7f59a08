-- with: setting_cuts, series_hours
WITH cutoffs AS (
    SELECT ds, count(*) OVER (PARTITION BY unique_id ORDER BY ds) AS behind,
           count(*) OVER (PARTITION BY unique_id ORDER BY ds DESC) - 1 AS ahead
    FROM series_hours
)
SELECT encoder, h, n, max_idx, val_idx AS val_cut, test_idx AS test_cut,
       count(ds) FILTER (ds + to_hours(h) <= s.val_cut) AS n_train,
       count(ds) FILTER (ds >= s.val_cut AND ds + to_hours(h) <= s.test_cut) AS n_validation,
       count(ds) FILTER (ds >= s.test_cut) AS n_test
FROM setting_cuts s LEFT JOIN cutoffs ON behind >= encoder AND ahead >= h
GROUP BY ALL
