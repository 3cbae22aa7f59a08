-- with: judged_observations
SELECT obs_id, stn, midnight + to_hours(hh - 1) AS ds, t, fh, ff, fx, u, p, q, rh, received_at
FROM judged_observations
WHERE reason IS NULL
