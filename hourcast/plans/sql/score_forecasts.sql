-- with: pairs
SELECT model, unique_id, count(e) AS n_pairs, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       avg(abs(e) / abs(y)) FILTER (y != 0) AS mape,
       avg(if(y = 0 AND yhat = 0, 0, 2 * abs(e) / (abs(y) + abs(yhat)))) AS smape
FROM (SELECT DISTINCT model, unique_id FROM backtest_windows) LEFT JOIN pairs USING (model, unique_id)
GROUP BY model, unique_id
