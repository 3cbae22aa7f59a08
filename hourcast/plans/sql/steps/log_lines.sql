WITH files AS (
    SELECT log_path, regexp_split_to_array(content, '\r?\n')[:-2] AS lines, string_split(lower(lines[1]), ',') AS names
    FROM training_logs
),
split AS (SELECT *, generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ',') AS fields FROM files)
SELECT log_path, line_no, fields[list_position(names, 'epoch')] AS epoch, fields[list_position(names, 'step')] AS step,
       fields[list_position(names, 'train_loss_step')] AS train_loss_step,
       fields[list_position(names, 'train_loss_epoch')] AS train_loss_epoch,
       fields[list_position(names, 'val_loss')] AS val_loss, fields[list_position(names, 'val_mae')] AS val_mae,
       fields[list_position(names, 'val_rmse')] AS val_rmse, fields[list_position(names, 'val_mape')] AS val_mape,
       fields[list_position(names, 'val_smape')] AS val_smape, fields[list_position(names, 'val_mase')] AS val_mase
FROM split
WHERE line_no > 1 AND len(fields) = len(names)
  AND regexp_full_match(epoch, '[0-9]+') AND regexp_full_match(step, '[0-9]+')
