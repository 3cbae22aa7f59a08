-- with: counter_steps
SELECT method, path, status, date_trunc('hour', ts) AS hour, sum(rise) AS increase,
       count(*) FILTER (restart) AS n_restarts, count(DISTINCT instance) AS n_instances
FROM counter_steps
WHERE metric = 'http_requests_total'
GROUP BY ALL
