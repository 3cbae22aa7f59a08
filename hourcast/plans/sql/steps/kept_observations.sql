-- with: valid_observations
SELECT * EXCLUDE (received_at), count(*) OVER (PARTITION BY stn, ds) AS n_deliveries
FROM valid_observations
QUALIFY row_number() OVER (PARTITION BY stn, ds ORDER BY obs_id) = 1
