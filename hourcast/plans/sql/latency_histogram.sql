-- with: events
SELECT method, path, le, count(*) FILTER (duration <= le::DOUBLE) AS n_requests, sum(duration) AS total_seconds
FROM (SELECT *,
             unnest(['0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1.0', '2.0', '5.0', '10.0', '+Inf']) AS le
      FROM events WHERE duration IS NOT NULL)
GROUP BY method, path, le
