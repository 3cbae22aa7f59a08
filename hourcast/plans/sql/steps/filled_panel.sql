-- The rows of `station_hours`, filled, with the calendar covariates.
WITH measured AS (SELECT stn, ds, y FROM station_hours WHERE y IS NOT NULL),
covariates AS (
    SELECT unique_id, stn, ds,
           coalesce(last_value(COLUMNS('^(fh|ff|fx|u|p|q|rh)$') IGNORE NULLS) OVER (PARTITION BY stn ORDER BY ds),
                    arg_min(COLUMNS('^(fh|ff|fx|u|p|q|rh)$'), ds) OVER (PARTITION BY stn), 0)::FLOAT AS "\1"
    FROM station_hours
)
SELECT c.unique_id, c.ds,
       coalesce(a.y + (b.y - a.y) * epoch(c.ds - a.ds) / epoch(b.ds - a.ds), a.y, b.y)::FLOAT AS y,
       fh, ff, fx, u, p, q, rh,
       sin(2 * pi() * hour(c.ds) / 24) AS hour_sin, cos(2 * pi() * hour(c.ds) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(c.ds) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(c.ds) - 1) / 7) AS dow_cos,
       sin(2 * pi() * month(c.ds) / 12) AS month_sin, cos(2 * pi() * month(c.ds) / 12) AS month_cos,
       hour(c.ds) AS hour, isodow(c.ds) - 1 AS dow, month(c.ds) AS month
FROM covariates c
ASOF LEFT JOIN measured a ON c.stn = a.stn AND c.ds >= a.ds
ASOF LEFT JOIN measured b ON c.stn = b.stn AND c.ds < b.ds
WHERE coalesce(a.y, b.y) IS NOT NULL
