SELECT DISTINCT *, time_bucket(INTERVAL 15 SECONDS, ts) AS tick_before FROM http_requests
