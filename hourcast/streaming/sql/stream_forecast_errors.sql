-- with: pairs
SELECT model, ds::DATE AS day, count(*) AS n_pairs, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM pairs
GROUP BY ALL
