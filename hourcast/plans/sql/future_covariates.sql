-- with: series_hours, sliding_windows
WITH steps AS (
    SELECT unique_id, cutoff, past[168] AS last_y, unnest(range(1, 25)) AS step, cutoff + to_hours(step) AS ds
    FROM sliding_windows
    WHERE split = 'test'
)
SELECT unique_id, cutoff, step, ds, step / 168 AS relative_idx, filled, y, last_y,
       series_hours.* EXCLUDE (unique_id, ds, filled, y)
FROM steps JOIN series_hours USING (unique_id, ds)
