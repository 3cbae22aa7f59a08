-- with: sliding_windows
SELECT unique_id, cutoff, yhat, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) ** 2)) AS rmse
FROM (SELECT *, unnest(future) AS y
      FROM (SELECT *, list_reduce(past, lambda level, y: 0.3 * y + 0.7 * level) AS yhat
            FROM sliding_windows WHERE split = 'test'))
GROUP BY ALL
