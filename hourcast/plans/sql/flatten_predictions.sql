SELECT window_id, model, unique_id, cutoff, step, cutoff + to_hours(step) AS ds,
       if(isfinite(y[step]), y[step], NULL) AS y, if(isfinite(yhat[step]), yhat[step], NULL) AS yhat
FROM (SELECT *, generate_subscripts(yhat, 1) AS step FROM backtest_windows)
