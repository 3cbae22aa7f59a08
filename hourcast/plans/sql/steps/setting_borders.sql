WITH settings(encoder, h, n) AS (VALUES (168, 24, 7), (72, 24, 3))
SELECT *, (SELECT min(ds) FROM panel_hours) AS first_ds, (SELECT max(ds) FROM panel_hours) AS last_ds,
       (SELECT date_diff('hour', min(ds), max(ds)) FROM panel_hours) AS max_idx
FROM settings
