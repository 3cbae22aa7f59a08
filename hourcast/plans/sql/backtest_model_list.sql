-- with: sliding_windows
WITH steps AS (
    SELECT unique_id, cutoff, unnest(future) AS y, past[168] AS naive, unnest(past[145:168]) AS seasonal,
           list_reduce(past, lambda state, y: 0.3 * y + 0.7 * state) AS level
    FROM sliding_windows
    WHERE fold IS NOT NULL
)
SELECT model, cutoff, count(DISTINCT unique_id) AS n_series,
       avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) ** 2)) AS rmse
FROM (UNPIVOT steps ON naive, seasonal, level INTO NAME model VALUE yhat)
GROUP BY model, cutoff
