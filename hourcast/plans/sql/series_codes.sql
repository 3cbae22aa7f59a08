-- with: target_scaler_fit
SELECT unique_id, code, count(*) AS n_rows
FROM panel_hours
LEFT JOIN (SELECT unique_id, row_number() OVER (ORDER BY unique_id) - 1 AS code FROM target_scaler_fit)
USING (unique_id)
GROUP BY ALL
