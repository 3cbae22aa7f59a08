SELECT *,
       try_strptime(yyyymmdd::VARCHAR, '%Y%m%d') AS midnight,
       CASE WHEN stn IS NULL THEN 'no_station'
            WHEN midnight IS NULL OR NOT regexp_full_match(yyyymmdd::VARCHAR, '[0-9]{8}') THEN 'bad_date'
            WHEN year(midnight) NOT BETWEEN 2001 AND 2030 THEN 'out_of_period'
            WHEN hh IS NULL OR hh NOT BETWEEN 1 AND 24 THEN 'bad_hour'
       END AS reason
FROM observations
