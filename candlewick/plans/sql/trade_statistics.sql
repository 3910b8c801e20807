-- Mean, population deviation, Sharpe and hit rate of the long-short profit.
WITH p AS (
  SELECT DISTINCT ON (pred_id) pred_id, run_id, epoch, split, ts, ret,
         CASE WHEN 1.0 / (1.0 + exp(-logit)) >= 0.5 THEN 1 ELSE -1 END AS position
  FROM predictions WHERE logit IS NOT NULL AND ret IS NOT NULL),
d AS (
  SELECT *, position - coalesce(lag(position) OVER (
              PARTITION BY run_id, epoch, split ORDER BY ts, pred_id), 0) AS change
  FROM p),
l AS (
  SELECT run_id, epoch, split, ret, position,
         position * ret - abs(change) * runs.cost AS pnl
  FROM d JOIN runs USING (run_id))
SELECT run_id, epoch, split, count(*)::BIGINT AS n, avg(pnl) AS mean, stddev_pop(pnl) AS std,
       CASE WHEN stddev_pop(pnl) > 1e-8 THEN avg(pnl) / stddev_pop(pnl) END AS sharpe,
       avg(CASE WHEN sign(ret) = position THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM l GROUP BY run_id, epoch, split
