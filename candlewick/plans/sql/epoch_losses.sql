-- Weighted, label-smoothed and focal log loss per run, epoch and split (weight 1).
WITH p AS (
  SELECT DISTINCT ON (pred_id) run_id, epoch, split, logit AS z, y::DOUBLE AS y
  FROM predictions WHERE logit IS NOT NULL AND y IS NOT NULL),
q AS (
  SELECT p.*, r.smoothing AS e, r.focal_alpha AS a, r.focal_gamma AS g, r.loss_kind,
         greatest(-z, 0) + ln(1 + exp(-abs(z))) AS sp_neg,
         greatest(z, 0) + ln(1 + exp(-abs(z))) AS sp_pos,
         1.0 / (1.0 + exp(-z)) AS prob
  FROM p JOIN runs r USING (run_id)),
l AS (
  SELECT run_id, epoch, split, loss_kind,
         y * sp_neg + (1 - y) * sp_pos AS bce,
         (y * (1 - e) + e / 2) * sp_neg + (1 - (y * (1 - e) + e / 2)) * sp_pos AS smoothed,
         CASE WHEN y = 1 THEN a ELSE 1 - a END
           * pow(1 - least(greatest(CASE WHEN y = 1 THEN prob ELSE 1 - prob END, 1e-6), 1 - 1e-6), g)
           * (y * sp_neg + (1 - y) * sp_pos) AS focal
  FROM q)
SELECT run_id, epoch, split, count(*)::BIGINT AS n, avg(bce) AS bce, avg(smoothed) AS smoothed,
       avg(focal) AS focal,
       CASE any_value(loss_kind) WHEN 'focal' THEN avg(focal)
            WHEN 'smoothed_bce' THEN avg(smoothed) ELSE avg(bce) END AS loss
FROM l GROUP BY run_id, epoch, split
