-- with: kept_observations as kept, station_hours
WITH cells AS (
    SELECT stn, ds, unnest(['t', 'fh', 'ff', 'fx', 'u', 'p', 'q', 'rh']) AS reading,
           unnest([y, fh, ff, fx, u, p, q, rh]) AS value
    FROM station_hours
),
numbered AS (
    SELECT *, count(value) OVER (PARTITION BY stn, reading ORDER BY ds) AS run,
           count(value) OVER (PARTITION BY stn, reading) AS n_measured
    FROM cells
),
runs AS (SELECT stn, reading, n_measured, run, count(*) - count(value) AS n FROM numbered GROUP BY ALL)
SELECT stn, reading, n_measured,
       sum(if(n_measured > 0 AND run = 0, n, 0)) AS n_before,
       sum(if(run > 0 AND run < n_measured, n, 0)) AS n_between,
       sum(if(n_measured > 0 AND run = n_measured, n, 0)) AS n_after,
       sum(if(n_measured = 0, n, 0)) AS n_never,
       max(n) AS longest_fill
FROM runs
GROUP BY ALL
