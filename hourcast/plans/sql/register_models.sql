WITH usable AS (
    SELECT params['station_id'] AS station_id, params['model'] AS model, run_id, start_time,
           if(isfinite(metrics['test_mae']), metrics['test_mae'], NULL) AS test_mae
    FROM tracking_runs JOIN experiments USING (experiment_id)
    WHERE name = 'hourly_forecasting' AND status = 'FINISHED'
      AND station_id IS NOT NULL AND model IN ('tft', 'nbeats', 'timexer', 'xlstmtime')
),
numbered AS (
    SELECT station_id, model, (row_number() OVER in_order)::INT AS version, run_id, start_time, test_mae,
           coalesce(test_mae < coalesce(min(test_mae) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                        'inf'::DOUBLE), false) AS promoted
    FROM usable
    WINDOW in_order AS (PARTITION BY station_id, model ORDER BY start_time, run_id)
)
SELECT *, promoted AND version = max(if(promoted, version, 0)) OVER (PARTITION BY station_id, model) AS serving
FROM numbered
