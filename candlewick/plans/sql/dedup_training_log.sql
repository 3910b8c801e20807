-- Latest training-log line per run and epoch, with the number of re-logs.
SELECT run_id, epoch,
       arg_max(train_loss, (logged_at, log_id)) AS train_loss,
       arg_max(lr, (logged_at, log_id)) AS lr,
       max(logged_at) AS logged_at,
       (count(*) - 1)::BIGINT AS relogged,
       max(max(epoch)) OVER (PARTITION BY run_id) AS last_epoch
FROM training_log GROUP BY run_id, epoch
