-- with: read_training_logs
SELECT log_path, epoch, max(step) AS last_step, count(train_loss_step) AS n_step_losses,
       avg(train_loss_step) AS mean_step_loss,
       arg_max(COLUMNS('^(train_loss_epoch|val_loss|val_mae|val_rmse|val_mase)$'), line_no) AS "\1"
FROM read_training_logs
GROUP BY log_path, epoch
