"""Metrics, losses, quantiles and calibration on hand-made rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from candlewick.operators import calibration, losses, metrics, thresholds
from candlewick.operators.quantiles import exact_quantiles

PROB = [0.9, 0.7, 0.3, 0.3, 0.5, 0.1]
Y = [1, 1, 0, 1, 0, 0]
RET = [0.02, 0.01, -0.01, 0.03, -0.02, 0.0]


def _preds(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i + 1, 1, PROB[i], Y[i], RET[i], t0 + dt.timedelta(days=i), 0.0005)
            for i in range(6)]
    return spark.createDataFrame(rows, "pred_id long, run_id long, prob double, y int, "
                                       "ret double, ts timestamp, cost double")


def test_confusion_rates_and_auc(spark):
    df = _preds(spark).withColumn("y_pred", metrics.threshold_class("prob", 0.5))
    r = metrics.classification_metrics(df, ["run_id"]).collect()[0]
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (2, 1, 1, 2)
    for c, v in [("accuracy", 2 / 3), ("balanced_accuracy", 2 / 3), ("f1", 2 / 3), ("mcc", 1 / 3)]:
        assert math.isclose(r[c], v, rel_tol=1e-9)
    auc = metrics.roc_auc(_preds(spark), ["run_id"], block_rows=2, bucket_rows=2).collect()[0]
    assert math.isclose(auc["auc"], 5 / 6)
    approx = metrics.approx_roc_auc(_preds(spark), ["run_id"]).collect()[0]
    assert abs(approx["auc"] - 5 / 6) <= 0.005


def test_one_class_and_empty_groups_degrade(spark):
    df = _preds(spark).withColumn("y", F.lit(1))
    groups = spark.createDataFrame([(1,), (2,)], "run_id long")
    got = {r["run_id"]: r for r in metrics.safe_metrics(df, ["run_id"], groups).collect()}
    assert got[1]["acc"] == 0.5 and got[1]["bal"] is None and got[1]["roc"] is None
    assert got[2]["n"] == 0 and got[2]["acc"] is None


def test_long_short_pnl_and_statistics(spark):
    pnl = metrics.long_short_pnl(_preds(spark), ["run_id"], ["ts", "pred_id"], thr=0.5,
                                 block_rows=2)
    got = [round(r["pnl"], 6) for r in pnl.orderBy("ts").collect()]
    assert got == [0.0195, 0.01, 0.009, -0.03, -0.021, -0.001]
    s = metrics.trade_statistics(pnl, ["run_id"]).collect()[0]
    assert round(s["mean"], 6) == -0.00225 and round(s["std"], 6) == 0.017668
    assert round(s["sharpe"], 6) == -0.127351 and s["hit_rate"] == 0.5


def test_sweep_matches_brute_force(spark):
    df = _preds(spark)
    counts = {r["i"]: r for r in thresholds.count_sweep(df, ["run_id"]).collect()}
    sharpe = {r["i"]: r for r in thresholds.sharpe_sweep(df, ["run_id"], ["ts", "pred_id"]).collect()}
    for i in range(thresholds.GRID_SIZE):
        thr = 0.05 + i * (0.9 / 90)
        pos = [1 if p >= thr else -1 for p in PROB]
        tp = sum(1 for p, y in zip(pos, Y) if p == 1 and y == 1)
        assert counts[i]["tp"] == tp
        prev, pnl = 0, []
        for p, r in zip(pos, RET):
            pnl.append(p * r - abs(p - prev) * 0.0005)
            prev = p
        mean = sum(pnl) / 6
        std = math.sqrt(sum((v - mean) ** 2 for v in pnl) / 6)
        assert math.isclose(sharpe[i]["mean"], mean, abs_tol=1e-12)
        want = mean / std if std > 1e-8 else None
        assert (sharpe[i]["sharpe"] is None) == (want is None)
        if want is not None:
            assert math.isclose(sharpe[i]["sharpe"], want, rel_tol=1e-6)


@pytest.mark.parametrize("z,y,bce,smoothed,focal", [
    (0.0, 1, 1.386294, 1.368966, 0.173287), (2.0, 0, 2.126928, 2.080101, 0.825039),
    (-1.0, 1, 2.626523, 2.568692, 0.701868), (800.0, 0, 800.0, 780.0, 399.9992)])
def test_losses_golden(spark, z, y, bce, smoothed, focal):
    df = spark.createDataFrame([(z, y)], "z double, y int")
    r = df.select(losses.weighted_log_loss("z", "y", 2.0).alias("a"),
                  losses.smoothed_log_loss("z", "y", 0.05, 2.0).alias("b"),
                  losses.focal_loss("z", "y", 0.5, 2.0, 2.0).alias("c")).collect()[0]
    assert [round(r[k], 4) for k in "abc"] == [round(bce, 4), round(smoothed, 4), round(focal, 4)]


def test_best_epoch_rule(spark):
    df = spark.createDataFrame([(1, 1, 0.5), (1, 2, 0.49995), (1, 3, 0.4), (2, 1, float("nan"))],
                               "run_id long, epoch int, loss double")
    got = {r["run_id"]: r for r in losses.best_epoch(df).collect()}
    assert got[1]["best_epoch"] == 3 and got[1]["epochs_seen"] == 3
    assert got[2]["best_epoch"] == 1


def test_exact_quantiles_plain_and_weighted(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("a", None)],
                               "g string, v double")
    r = exact_quantiles(df, ["g"], "v", {"q10": 0.1, "m": 0.5, "q90": 0.9},
                        block_rows=2, bucket_rows=2).collect()[0]
    assert r["n"] == 4 and [round(r[k], 9) for k in ("q10", "m", "q90")] == [1.3, 2.5, 7.9]
    w = spark.createDataFrame([("a", 1.0, 1), ("a", 2.0, 2), ("a", 4.0, 2), ("a", 8.0, 1),
                               ("a", 100.0, 0)], "g string, v double, w int")
    r = exact_quantiles(w, ["g"], "v", {"q10": 0.1, "m": 0.5, "q90": 0.9}, weight="w").collect()[0]
    assert r["n"] == 6 and [round(r[k], 9) for k in ("q10", "m", "q90")] == [1.5, 3.0, 6.0]


def test_isotonic_fit_and_apply(spark):
    pts = _preds(spark)
    knots = calibration.isotonic_knots(pts, ["run_id"], block_rows=2, bucket_rows=2)
    got = {round(r["prob"], 6): r["value"] for r in knots.collect()}
    want = {0.1: 0.0, 0.3: 1 / 3, 0.5: 1 / 3, 0.7: 1.0, 0.9: 1.0}
    assert all(math.isclose(got[k], v) for k, v in want.items())
    q = spark.createDataFrame([(i, 1, p) for i, p in enumerate([0.0, 0.2, 0.4, 0.6, 1.0])],
                              "pred_id long, run_id long, prob double")
    mapped = calibration.apply_isotonic(q, knots, ["run_id"], row_key="pred_id", block_rows=2)
    vals = [r["prob_cal"] for r in mapped.orderBy("pred_id").collect()]
    assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(vals, [0, 1 / 6, 1 / 3, 2 / 3, 1]))


def test_a_run_without_returns_still_has_all_candidates(spark):
    rows = spark.createDataFrame([(1, k, k % 2, None, 0.3 + k / 10) for k in range(4)], "run_id long, pred_id long, y int, ret double, prob_cal double")
    runs = spark.createDataFrame([(1, "Sharpe", 0.0)], "run_id long, threshold_metric string, cost double")
    got = thresholds.threshold_sweep(rows.withColumn("ts", F.timestamp_micros("pred_id")), runs).collect()
    assert sorted(r["i"] for r in got) == list(range(91)) and {r["score"] for r in got} == {None}
