-- with: sliding_windows
SELECT unique_id, fold, cutoff, unnest(range(1, 25)) AS step, cutoff + to_hours(step) AS ds,
       unnest(future) AS y, past[168] AS yhat
FROM sliding_windows
WHERE fold IS NOT NULL
