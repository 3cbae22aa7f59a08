-- with: events
SELECT date_trunc('minute', ts) AS minute, method, path, status,
       count(*) FILTER (logged_at <= ts + INTERVAL 10 MINUTES) AS n_requests,
       count(*) FILTER (logged_at > ts + INTERVAL 10 MINUTES) AS n_late
FROM events
WHERE status IS NOT NULL
GROUP BY ALL
