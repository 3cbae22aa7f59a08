-- with: pairs
SELECT model, step, count(*) AS n_pairs, avg(yhat - y) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM pairs
GROUP BY model, step
