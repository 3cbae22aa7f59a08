-- with: read_training_logs
SELECT f.log_path, count(val_loss) AS n_validations,
       first(epoch ORDER BY val_loss, line_no) AS best_epoch, first(step ORDER BY val_loss, line_no) AS best_step,
       min(val_loss) AS best_val_loss,
       last(epoch ORDER BY line_no) AS last_epoch, last(val_loss ORDER BY line_no) AS last_val_loss
FROM training_logs f LEFT JOIN read_training_logs l ON f.log_path = l.log_path AND val_loss IS NOT NULL
GROUP BY f.log_path
