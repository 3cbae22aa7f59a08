-- with: series_hours, sliding_windows, borders
WITH inputs AS (
    SELECT unique_id, ds, y,
           [fh, ff, fx, u, p, q, rh, hour_sin, hour_cos, dow_sin, dow_cos, month_sin, month_cos, hour, dow, month] AS x
    FROM series_hours
),
scales AS (
    SELECT unique_id, avg(y) AS y_center, if(count(DISTINCT y) = 1, 1, stddev_samp(y)) AS y_scale
    FROM panel_hours
    WHERE ds <= (SELECT last_ds FROM borders) - INTERVAL 336 HOURS
    GROUP BY unique_id
)
SELECT w.unique_id, cutoff,
       list(list_append(x, y) ORDER BY ds) FILTER (ds <= cutoff) AS encoder,
       list(x ORDER BY ds) FILTER (ds > cutoff) AS decoder,
       168 AS encoder_length, y_center, y_scale
FROM sliding_windows w
JOIN inputs i ON w.unique_id = i.unique_id AND ds > cutoff - INTERVAL 168 HOURS AND ds <= cutoff + INTERVAL 24 HOURS
LEFT JOIN scales s ON w.unique_id = s.unique_id
WHERE fold IS NOT NULL
GROUP BY w.unique_id, cutoff, y_center, y_scale
