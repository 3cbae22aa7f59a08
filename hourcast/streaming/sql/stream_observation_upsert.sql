-- with: kept_observations
SELECT stn, ds, obs_id, t, fh, ff, fx, u, p, q, rh, n_deliveries FROM kept_observations
