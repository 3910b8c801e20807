-- Long-short position at 0.5 and its profit after the run's trading cost.
WITH p AS (
  SELECT DISTINCT ON (pred_id) pred_id, run_id, epoch, split, ts, ret,
         CASE WHEN 1.0 / (1.0 + exp(-logit)) >= 0.5 THEN 1 ELSE -1 END AS position
  FROM predictions WHERE logit IS NOT NULL AND ret IS NOT NULL),
d AS (
  SELECT *, position - coalesce(lag(position) OVER (
              PARTITION BY run_id, epoch, split ORDER BY ts, pred_id), 0) AS change
  FROM p)
SELECT pred_id, run_id, epoch, split, ts, position,
       position * ret - abs(change) * runs.cost AS pnl
FROM d JOIN runs USING (run_id)
