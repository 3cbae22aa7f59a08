-- with: checked_requests
SELECT request_id, error, if(error IS NULL, 'naive_api_stub', NULL) AS model,
       if(error IS NULL, coalesce(h, 24), NULL) AS h,
       if(error IS NULL,
          [{ds: strftime(last_ds + to_hours(step), '%Y-%m-%d %H:%M:%S'), yhat: yhat}
           FOR step IN generate_series(1, coalesce(checked_requests.h, 24))], NULL) AS forecast
FROM checked_requests
