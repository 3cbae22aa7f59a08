-- with: valid_observations
SELECT stn, ds, count(*) AS n_rows, min(obs_id) AS kept_obs_id,
       count(DISTINCT [t, fh, ff, fx, u, p, q, rh]) AS n_versions,
       first(t ORDER BY obs_id) AS kept_t, min(t) AS min_t, max(t) AS max_t
FROM valid_observations
GROUP BY stn, ds
HAVING count(*) > 1
