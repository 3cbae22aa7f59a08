-- with: finished_runs
WITH ours AS (SELECT * FROM finished_runs WHERE experiment = 'hourly_forecasting' AND station_id IS NOT NULL),
slots AS (
    SELECT station_id, unnest([1, 2, 3, 4]) AS position, unnest(['tft', 'nbeats', 'timexer', 'xlstmtime']) AS model
    FROM ours GROUP BY station_id
),
lines AS (
    SELECT station_id, position,
           [model, coalesce(run_id, '')]
               || [if(isfinite(x), printf('%.6f', x), '') FOR x IN [test_mae, test_rmse, val_loss]] AS cells
    FROM slots LEFT JOIN ours USING (station_id, model)
    QUALIFY row_number() OVER (PARTITION BY station_id, position ORDER BY place) = 1
)
SELECT station_id,
       concat_ws(chr(10), '# Model comparison (latest runs)', '',
                 '| model | run_id | test_mae | test_rmse | val_loss |',
                 '|---|---|---|---|---|',
                 string_agg('| ' || array_to_string(cells, ' | ') || ' |', chr(10) ORDER BY position)) AS report
FROM lines
GROUP BY station_id
