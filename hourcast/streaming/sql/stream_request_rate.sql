-- with: events_by_window
SELECT tick AS window_end, method, path, status, count(*) AS n_requests, count(*) / 300 AS rate
FROM events_by_window
WHERE status IS NOT NULL AND logged_at <= ts + INTERVAL 10 MINUTES
GROUP BY ALL
