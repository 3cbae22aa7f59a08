-- with: events_by_tick as ticked, bucket_p95
SELECT * FROM bucket_p95
