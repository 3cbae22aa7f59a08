-- The bucket estimate of the 95th percentile per tick of `ticked`.
WITH buckets AS (
    SELECT tick, bound, count(*) AS n, count(*) FILTER (duration <= bound) AS n_within,
           lag(bound, 1, 0) OVER rising AS bound_before, lag(n_within, 1, 0) OVER rising AS within_before
    FROM (SELECT tick, duration, unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2, 5, 10]::DOUBLE[]) AS bound
          FROM ticked WHERE duration IS NOT NULL)
    GROUP BY tick, bound
    WINDOW rising AS (PARTITION BY tick ORDER BY bound)
)
SELECT tick, n AS n_requests,
       coalesce(arg_min(bound_before + (bound - bound_before) * (0.95 * n - within_before)
                        / (n_within - within_before), bound)
                    FILTER (n_within >= 0.95 * n), 10) AS p95
FROM buckets
GROUP BY tick, n
