-- with: log_lines, read_training_logs
WITH checks AS (
    SELECT log_path, l.epoch, l.val_loss, row_number() OVER run AS n,
           l.val_loss < coalesce(min(l.val_loss) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                 'inf') AS improves
    FROM read_training_logs l JOIN log_lines raw USING (log_path, line_no)
    WHERE raw.val_loss != ''
    WINDOW run AS (PARTITION BY log_path ORDER BY line_no)
),
streaks AS (SELECT *, n - max(n) FILTER (improves) OVER (PARTITION BY log_path ORDER BY n) AS streak FROM checks),
stops AS (SELECT *, min(n) FILTER (val_loss IS NULL OR streak = 3) OVER (PARTITION BY log_path) AS stop FROM streaks)
SELECT log_path, max(epoch) FILTER (n = stop) AS stop_epoch,
       max(if(val_loss IS NULL, 'not_finite', 'patience')) FILTER (n = stop) AS reason,
       count(*) FILTER (n > stop) AS n_saved, min(val_loss) FILTER (stop IS NULL OR n <= stop) AS best_val_loss
FROM stops
GROUP BY log_path
