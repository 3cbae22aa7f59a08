-- with: sliding_windows
WITH levels AS (
    SELECT unique_id, split, future, alpha, list_reduce(past, lambda level, y: alpha * y + (1 - alpha) * level) AS yhat
    FROM (SELECT *, unnest([0.02, 0.05, 0.1, 0.3, 0.6, 1]::DOUBLE[]) AS alpha
          FROM sliding_windows WHERE split != 'train')
),
scores AS (
    SELECT unique_id, alpha, avg(abs(y - yhat)) FILTER (split = 'validation') AS val_mae,
           avg(abs(y - yhat)) FILTER (split = 'test') AS test_mae
    FROM (SELECT *, unnest(future) AS y FROM levels)
    GROUP BY unique_id, alpha
    QUALIFY val_mae <= min(val_mae) OVER (PARTITION BY unique_id) + 1e-9
)
SELECT * FROM scores QUALIFY alpha = min(alpha) OVER (PARTITION BY unique_id)
