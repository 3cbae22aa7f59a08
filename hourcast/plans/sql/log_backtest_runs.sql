-- with: flat_runs, score_forecasts
WITH scored AS (
    SELECT 'backtest/' || model || '/' || unique_id AS run_id,
           (SELECT experiment_id FROM experiments WHERE name = 'hourly_forecasting') AS experiment_id,
           'FINISHED' AS status, max(cutoff) AS start_time, model, mae AS test_mae, rmse AS test_rmse
    FROM score_forecasts JOIN backtest_windows USING (model, unique_id)
    GROUP BY model, unique_id, mae, rmse
)
SELECT * FROM scored
UNION ALL
SELECT run_id, experiment_id, status, start_time, model, test_mae, test_rmse
FROM flat_runs ANTI JOIN scored USING (run_id)
