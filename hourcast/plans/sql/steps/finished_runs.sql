-- with: flat_runs
SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id) AS place
FROM flat_runs
WHERE status = 'FINISHED'
