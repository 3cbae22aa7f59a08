-- with: counter_steps
SELECT instance, method, path, status, count(*) AS n_samples, sum(rise) AS increase,
       count(*) FILTER (restart) AS n_restarts, max(ts) AS last_ts, arg_max(value, ts) AS last_value
FROM counter_steps
WHERE metric = 'http_requests_total'
GROUP BY ALL
