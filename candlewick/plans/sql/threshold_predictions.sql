-- Class of every distinct scored row at threshold 0.5.
SELECT pred_id, run_id, epoch, split, ts, prob,
       CASE WHEN prob IS NULL THEN NULL WHEN prob >= 0.5 THEN 1 ELSE 0 END AS y_pred
FROM (SELECT DISTINCT ON (pred_id) pred_id, run_id, epoch, split, ts,
             1.0 / (1.0 + exp(-logit)) AS prob
      FROM predictions) AS p
