-- Long-or-flat signal at 0.5 and its cost-free profit per distinct scored row.
SELECT pred_id, run_id, ts, long_signal, log_return, long_signal * log_return AS pnl_signal
FROM (SELECT DISTINCT ON (pred_id) pred_id, run_id, ts,
             CASE WHEN 1.0 / (1.0 + exp(-logit)) >= 0.5 THEN 1 ELSE 0 END AS long_signal,
             coalesce(ret, 0.0) AS log_return
      FROM predictions WHERE logit IS NOT NULL) AS p
