-- with: series_hours, borders
SELECT unique_id, ds AS cutoff,
       CASE WHEN ds + INTERVAL 24 HOURS <= (SELECT val_cut FROM borders) THEN 'train'
            WHEN ds >= (SELECT val_cut FROM borders)
                 AND ds + INTERVAL 24 HOURS <= (SELECT test_cut FROM borders) THEN 'validation'
            WHEN ds >= (SELECT test_cut FROM borders) THEN 'test'
       END AS split,
       list_position([168, 144, 120, 96, 72, 48, 24], date_diff('hour', ds, (SELECT last_ds FROM borders))) AS fold,
       list(y::DOUBLE) OVER (series ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS past,
       list(y::DOUBLE) OVER (series ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) AS future
FROM series_hours
WINDOW series AS (PARTITION BY unique_id ORDER BY ds)
QUALIFY len(past) = 168 AND len(future) = 24
