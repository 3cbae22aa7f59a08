-- with: kept_observations as kept, station_hours
WITH numbered AS (
    SELECT *, count(y) OVER (PARTITION BY stn ORDER BY ds) AS run, count(y) OVER (PARTITION BY stn) AS last_run
    FROM station_hours
)
SELECT stn, min(ds) AS gap_start, max(ds) AS gap_end, count(*) AS n_hours,
       count(*) FILTER (NOT delivered) AS n_absent,
       CASE WHEN last_run = 0 THEN 'whole' WHEN run = 0 THEN 'leading' WHEN run = last_run THEN 'trailing'
            ELSE 'inner' END AS kind
FROM numbered
WHERE y IS NULL
GROUP BY stn, run, last_run
