-- with: valid_observations
SELECT 'STN_' || stn AS unique_id, max(ds) FILTER (t IS NOT NULL) AS value_ds,
       max(ds) + INTERVAL 1 HOUR AS forecast_start, max(ds) + INTERVAL 24 HOURS AS forecast_end,
       coalesce(first(t ORDER BY ds DESC, obs_id) FILTER (t IS NOT NULL) / 10, 0) AS yhat
FROM valid_observations
GROUP BY stn
