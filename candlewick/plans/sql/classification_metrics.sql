-- Confusion counts and rates per run, epoch and split at threshold 0.5.
WITH p AS (
  SELECT DISTINCT ON (pred_id) run_id, epoch, split, y,
         CASE WHEN 1.0 / (1.0 + exp(-logit)) >= 0.5 THEN 1 ELSE 0 END AS yp
  FROM predictions WHERE logit IS NOT NULL AND y IS NOT NULL),
c AS (
  SELECT run_id, epoch, split, count(*)::BIGINT AS n,
         count(*) FILTER (WHERE y = 1 AND yp = 1)::BIGINT AS tp,
         count(*) FILTER (WHERE y = 0 AND yp = 1)::BIGINT AS fp,
         count(*) FILTER (WHERE y = 1 AND yp = 0)::BIGINT AS fn,
         count(*) FILTER (WHERE y = 0 AND yp = 0)::BIGINT AS tn
  FROM p GROUP BY run_id, epoch, split)
SELECT run_id, epoch, split, n, tp, fp, fn, tn,
       (tp + tn)::DOUBLE / n AS accuracy,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp::DOUBLE / (tp + fn) + tn::DOUBLE / (tn + fp)) / 2
            WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn)
            ELSE tn::DOUBLE / (tn + fp) END AS balanced_accuracy,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
            THEN (tp::DOUBLE * tn - fp::DOUBLE * fn)
                 / sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn))
            ELSE 0.0 END AS mcc
FROM c
