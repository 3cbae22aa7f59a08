-- with: finished_runs, compared_models
SELECT position, m.model, run_id, test_mae, test_rmse, val_loss
FROM compared_models m LEFT JOIN finished_runs r ON m.model = r.model AND experiment = 'hourly_forecasting'
QUALIFY row_number() OVER (PARTITION BY position ORDER BY place) = 1
