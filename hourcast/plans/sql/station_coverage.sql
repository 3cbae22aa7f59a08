-- with: kept_observations
SELECT stn, min(ds) AS first_ds, max(ds) AS last_ds, date_diff('hour', first_ds, last_ds) + 1 AS span_hours,
       sum(n_deliveries) AS n_rows, count(*) AS n_hours, sum(gap) AS missing_hours,
       count(*) - count(t) AS hours_without_t, max(gap) AS longest_gap
FROM (SELECT *, coalesce(date_diff('hour', lag(ds) OVER (PARTITION BY stn ORDER BY ds), ds) - 1, 0) AS gap
      FROM kept_observations)
GROUP BY stn
