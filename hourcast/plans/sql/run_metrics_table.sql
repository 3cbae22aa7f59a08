-- with: flat_runs
WITH texts AS (
    SELECT *, params['horizon_hours'] AS horizon_hours, params['encoder_hours'] AS encoder_hours,
           params['n_windows'] AS n_windows, params['epochs'] AS epochs, params['batch_size'] AS batch_size
    FROM flat_runs
)
SELECT run_id, experiment, status, model, station_id,
       nullif(regexp_extract(COLUMNS('^(.*_hours|n_windows|epochs|batch_size)$'), '^[0-9]{1,9}$'), '')::INT AS "\1",
       test_mae, test_rmse, val_loss, epoch(end_time - start_time) AS seconds
FROM texts
