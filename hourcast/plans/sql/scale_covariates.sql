-- with: series_hours, covariate_scaler_fit
WITH cells AS (
    SELECT unique_id, ds, covariate, (value - mean) / scale AS scaled
    FROM (UNPIVOT series_hours ON COLUMNS(* EXCLUDE (unique_id, ds, filled, y)) INTO NAME covariate VALUE value)
    JOIN covariate_scaler_fit USING (covariate)
    WHERE NOT filled
)
SELECT * FROM cells PIVOT (first(scaled) FOR covariate IN (
    'fh', 'ff', 'fx', 'u', 'p', 'q', 'rh',
    'hour_sin', 'hour_cos', 'dow_sin', 'dow_cos', 'month_sin', 'month_cos', 'hour', 'dow', 'month'
))
