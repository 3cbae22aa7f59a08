-- with: kept_observations as kept, station_hours
SELECT unique_id, ds, obs_id, h.y, h.fh, h.ff, h.fx, h.u, h.p, h.q, h.rh
FROM station_hours h LEFT JOIN kept USING (stn, ds)
