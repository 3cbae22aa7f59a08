-- with: kept_observations as kept, station_hours
WITH days AS (SELECT unique_id, ds::DATE AS day, count(y) AS n_hours, avg(y) AS y FROM station_hours GROUP BY ALL),
measured AS (SELECT * FROM days WHERE n_hours > 0)
SELECT d.unique_id, d.day, d.n_hours, coalesce(a.y + (b.y - a.y) * (d.day - a.day) / (b.day - a.day), a.y, b.y) AS y
FROM days d
ASOF LEFT JOIN measured a ON d.unique_id = a.unique_id AND d.day >= a.day
ASOF LEFT JOIN measured b ON d.unique_id = b.unique_id AND d.day < b.day
WHERE coalesce(a.y, b.y) IS NOT NULL
