-- with: counter_rates
WITH sums AS (
    SELECT tick, try_cast(le AS DOUBLE) AS bound, sum(rate) AS rate
    FROM counter_rates
    WHERE metric = 'http_request_duration_seconds_bucket' AND (le = '+Inf' OR isfinite(bound))
    GROUP BY ALL
),
buckets AS (
    SELECT *, lag(bound) OVER rising AS bound_before, lag(rate, 1, 0) OVER rising AS rate_before,
           max(rate) FILTER (isinf(bound)) OVER (PARTITION BY tick) AS total_rate
    FROM sums
    WINDOW rising AS (PARTITION BY tick ORDER BY bound)
)
SELECT tick, total_rate,
       if(isinf(bound), bound_before, coalesce(bound_before, 0)
          + (bound - coalesce(bound_before, 0)) * (0.95 * total_rate - rate_before) / (rate - rate_before)) AS p95
FROM buckets
WHERE total_rate > 0 AND rate >= 0.95 * total_rate
QUALIFY row_number() OVER (PARTITION BY tick ORDER BY bound) = 1
