-- NaN is told by its text: DuckDB answers isnan from Parquet statistics, which leave NaN out.
SELECT tracking_runs.*, name AS experiment, params['model'] AS model, params['station_id'] AS station_id,
       if(metrics['test_mae']::VARCHAR LIKE '%nan', NULL, metrics['test_mae']) AS test_mae,
       if(metrics['test_rmse']::VARCHAR LIKE '%nan', NULL, metrics['test_rmse']) AS test_rmse,
       if(metrics['val_loss']::VARCHAR LIKE '%nan', NULL, metrics['val_loss']) AS val_loss
FROM tracking_runs LEFT JOIN experiments USING (experiment_id)
