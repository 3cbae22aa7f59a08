-- with: finished_runs, compared_models
SELECT experiment, model, run_id, start_time, test_mae, test_rmse, val_loss
FROM finished_runs SEMI JOIN compared_models USING (model)
WHERE experiment IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY experiment, model)
