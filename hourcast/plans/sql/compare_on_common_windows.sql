-- with: pairs, compared_models
WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY unique_id, cutoff, step) = 4 AS common
    FROM pairs SEMI JOIN compared_models USING (model)
    WHERE window_id IN (SELECT max(window_id) FROM backtest_windows GROUP BY model, unique_id, cutoff)
),
scores AS (
    SELECT model, count(e) AS n_own, avg(abs(e)) AS own_mae, count(e) FILTER (common) AS n_common,
           avg(abs(e)) FILTER (common) AS mae, sqrt(avg(e * e) FILTER (common)) AS rmse
    FROM compared_models LEFT JOIN newest USING (model)
    GROUP BY model
)
SELECT *, if(mae IS NULL, NULL, rank() OVER (ORDER BY mae NULLS LAST)) AS rank FROM scores
