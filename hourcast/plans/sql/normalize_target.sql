-- with: target_scaler_fit
WITH scaled AS (
    SELECT unique_id, ds, y, n_rows IS NOT NULL AS seen,
           coalesce(y_center, (SELECT median(y_center) FROM target_scaler_fit)) AS y_center,
           coalesce(y_scale, (SELECT median(y_scale) FROM target_scaler_fit)) AS y_scale
    FROM panel_hours LEFT JOIN target_scaler_fit USING (unique_id)
)
SELECT * EXCLUDE (y), (y - y_center) / y_scale AS y_norm FROM scaled
