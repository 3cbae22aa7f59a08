-- with: counter_steps
WITH ticks AS (
    SELECT time_bucket(INTERVAL 15 SECONDS, max(ts)) - to_seconds(15 * unnest(range(240))) AS tick FROM metric_samples
)
SELECT metric, instance, method, path, status, le, tick,
       sum(rise) FILTER (ts_before > tick - INTERVAL 5 MINUTES) / epoch(max(ts) - min(ts)) AS rate
FROM counter_steps JOIN ticks ON ts > tick - INTERVAL 5 MINUTES AND ts <= tick
GROUP BY metric, instance, method, path, status, le, tick
HAVING count(*) >= 2
