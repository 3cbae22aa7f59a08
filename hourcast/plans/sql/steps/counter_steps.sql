-- NaN is told by its text: DuckDB answers isnan from Parquet statistics, which leave NaN out.
SELECT *, lag(ts) OVER series AS ts_before, lag(value) OVER series AS value_before,
       coalesce(value < value_before, false) AS restart, coalesce(if(restart, value, value - value_before), 0) AS rise
FROM (SELECT metric, instance, method, path, ts, max(value) AS value,
             if(metric = 'http_requests_total', status, NULL) AS status,
             if(metric = 'http_requests_total', NULL, le) AS le
      FROM metric_samples WHERE value::VARCHAR NOT LIKE '%nan' GROUP BY ALL)
WINDOW series AS (PARTITION BY metric, instance, method, path, status, le ORDER BY ts)
