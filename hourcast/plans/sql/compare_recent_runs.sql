-- with: finished_runs
WITH slots AS (
    SELECT name, unnest([1, 2, 3, 4]) AS position, unnest(['tft', 'nbeats', 'timexer', 'xlstmtime']) AS model
    FROM experiments
)
SELECT name AS experiment, position, s.model, place, run_id, test_mae, test_rmse, val_loss
FROM slots s LEFT JOIN finished_runs r ON s.name = r.experiment AND s.model = r.model AND place <= 200
QUALIFY row_number() OVER (PARTITION BY name, position ORDER BY place) = 1
