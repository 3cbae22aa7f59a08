-- with: flatten_predictions, pairs
WITH bands AS (
    SELECT model, step, count(*) AS n, quantile_cont(e, 0.05) AS low, quantile_cont(e, 0.95) AS high
    FROM pairs
    WHERE cutoff <= (SELECT max(cutoff) FROM backtest_windows) - INTERVAL 24 HOURS
    GROUP BY model, step
)
SELECT window_id, model, unique_id, step, coalesce(n, 0) AS n_residuals, yhat, yhat + low AS lower, yhat + high AS upper
FROM flatten_predictions LEFT JOIN bands USING (model, step)
WHERE cutoff = (SELECT max(cutoff) FROM backtest_windows) AND yhat IS NOT NULL
