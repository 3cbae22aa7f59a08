-- with: normalize_target, borders
WITH profile AS (
    SELECT hour(ds) AS hour, avg(y_norm) AS mean FROM normalize_target
    WHERE ds <= (SELECT val_cut FROM borders)
    GROUP BY ALL
),
steps AS (
    SELECT unique_id, y_center, y_scale, unnest(range(1, 25)) AS step, max(ds) + to_hours(step) AS ds
    FROM normalize_target
    GROUP BY unique_id, y_center, y_scale
)
SELECT unique_id, step, ds, coalesce(mean, 0) AS yhat_norm, yhat_norm * y_scale + y_center AS yhat
FROM steps LEFT JOIN profile ON hour(ds) = profile.hour
