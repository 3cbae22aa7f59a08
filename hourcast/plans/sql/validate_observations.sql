-- with: judged_observations
SELECT obs_id, stn, yyyymmdd, hh, reason FROM judged_observations WHERE reason IS NOT NULL
