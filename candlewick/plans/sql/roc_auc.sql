-- Exact ROC-AUC per run, epoch and split from average ranks (ties count half).
WITH p AS (
  SELECT DISTINCT ON (pred_id) run_id, epoch, split, y, 1.0 / (1.0 + exp(-logit)) AS s
  FROM predictions WHERE logit IS NOT NULL AND y IS NOT NULL),
r AS (
  SELECT run_id, epoch, split, y,
         rank() OVER (PARTITION BY run_id, epoch, split ORDER BY s)
           + (count(*) OVER (PARTITION BY run_id, epoch, split, s) - 1) / 2.0 AS avg_rank
  FROM p),
g AS (
  SELECT run_id, epoch, split,
         count(*) FILTER (WHERE y = 1)::BIGINT AS positives,
         count(*) FILTER (WHERE y = 0)::BIGINT AS negatives,
         sum(avg_rank) FILTER (WHERE y = 1) AS pos_rank_sum
  FROM r GROUP BY run_id, epoch, split)
SELECT run_id, epoch, split, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (pos_rank_sum - positives * (positives + 1) / 2.0)
                 / (positives::DOUBLE * negatives) END AS auc
FROM g
