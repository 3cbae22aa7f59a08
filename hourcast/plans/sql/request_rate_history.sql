-- with: events_by_tick
SELECT method, path, status, tick, count(*) AS n_requests, count(*) / 300 AS rate
FROM events_by_tick
WHERE status IS NOT NULL
GROUP BY ALL
