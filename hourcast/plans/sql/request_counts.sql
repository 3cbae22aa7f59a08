-- with: events
SELECT method, path, status, count(*) AS n_requests, min(ts) AS first_ts, max(ts) AS last_ts
FROM events
WHERE status IS NOT NULL
GROUP BY ALL
