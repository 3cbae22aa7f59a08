-- with: events_by_window as ticked, bucket_p95
SELECT tick AS window_end, n_requests, p95 FROM bucket_p95
