-- with: finished_runs, compared_models
WITH latest AS (
    SELECT experiment_id, station_id, model, count(*) OVER own AS n_runs,
           run_id, start_time, test_mae, test_rmse, val_loss
    FROM finished_runs SEMI JOIN compared_models USING (model)
    WHERE station_id IS NOT NULL
    WINDOW own AS (PARTITION BY experiment_id, station_id, model)
    QUALIFY place = min(place) OVER own
)
SELECT *, if(test_mae IS NULL, NULL, rank() OVER (PARTITION BY experiment_id, station_id ORDER BY test_mae)) AS rank
FROM latest
