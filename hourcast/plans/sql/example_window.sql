-- with: flatten_predictions
SELECT model, unique_id, window_id, step, ds, y, yhat
FROM flatten_predictions
QUALIFY rank() OVER (PARTITION BY model, unique_id ORDER BY cutoff DESC, window_id DESC) = 1
