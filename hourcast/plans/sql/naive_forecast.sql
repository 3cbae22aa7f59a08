-- with: kept_observations
SELECT 'STN_' || stn AS unique_id, unnest(range(1, 25)) AS step, max(ds) + to_hours(step) AS ds,
       coalesce(arg_max(t, ds) / 10, 0) AS yhat
FROM kept_observations
GROUP BY stn
