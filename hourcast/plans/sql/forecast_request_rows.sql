-- with: checked_requests
SELECT request_id, unnest(generate_series(1, coalesce(h, horizon_hours, 24))) AS step,
       last_ds + to_hours(step) AS ds, yhat
FROM checked_requests
WHERE error IS NULL AND horizon_hours_fine
