-- with: valid_observations
SELECT * FROM valid_observations
WHERE received_at < TIMESTAMP '2021-01-18'
QUALIFY row_number() OVER (PARTITION BY stn, ds ORDER BY obs_id) = 1
