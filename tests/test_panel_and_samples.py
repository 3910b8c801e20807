"""Panel labels, window ends, scaling and quantiles against values worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest

from candlewick.operators import panel, samples
from candlewick.operators.quantiles import exact_quantiles

DAY = [dt.datetime(2021, 1, d) for d in range(1, 8)]


def test_forward_return_and_labels(spark):
    closes = [100.0, 110.0, 110.0, None, 99.0, 98.9]
    axis = spark.createDataFrame([(s, DAY[i], i, c) for s in (1, 2, 3) for i, c in enumerate(closes)],
                                 "study_id long, ts timestamp, row_pos long, main_close double")
    forward = panel.forward_return(axis, block_rows=2)
    first = forward.filter("study_id = 1 and row_pos = 0").first()
    assert first["ret_next"] == pytest.approx(0.1) and first["logret_next"] == pytest.approx(math.log(1.1))
    settings = spark.createDataFrame([(1, 0.01, "drop"), (2, 0.01, "keep"), (3, 0.0, "drop")],
                                     "study_id long, margin_tau double, neutral_policy string")
    labels = panel.direction_label(forward, settings).orderBy("study_id", "row_pos").collect()
    assert [(r["study_id"], r["row_pos"], r["y_up"]) for r in labels] == [
        (1, 0, 1), (2, 0, 1), (2, 1, None), (2, 4, None), (3, 0, 1), (3, 1, 0), (3, 4, 0)]


def test_volatility_regimes(spark):
    vol = spark.createDataFrame([(1, DAY[i], i, v) for i, v in enumerate([0.1, 0.2, 0.3, None])],
                                "study_id long, ts timestamp, row_pos long, vol30 double")
    cuts = spark.createDataFrame([(1, 0.1, 0.3)], "study_id long, q33 double, q66 double")
    flags = panel.volatility_regime(vol, cuts).orderBy("row_pos").collect()
    assert [(r["regime_low"], r["regime_mid"], r["regime_high"]) for r in flags] == [
        (1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0)]


def test_window_ends_and_their_coverage(spark):
    labels = [1, 0, None, 1, 0, 1]
    axis = spark.createDataFrame([(1, DAY[i], i, y) for i, y in enumerate(labels)],
                                 "study_id long, ts timestamp, pos long, y_up int")
    settings = spark.createDataFrame([(1, 3)], "study_id long, window int")
    ends = samples.eligible_ends(axis, settings)
    assert sorted(r["pos"] for r in ends.collect()) == [3, 4, 5]
    split = spark.createDataFrame([(1, DAY[3], "train"), (1, DAY[4], "val"), (1, DAY[5], "train")],
                                  "study_id long, ts timestamp, split string")
    weights = samples.coverage_weights(axis, split, settings, block_rows=2).orderBy("pos").collect()
    assert [r["weight"] for r in weights] == [0, 1, 1, 2, 1, 1]


def test_scaled_rows(spark):
    rows = spark.createDataFrame([(1, DAY[0], {"a": 5.0, "b": float("inf")}), (1, DAY[1], {"b": 3.0})],
                                 "study_id long, ts timestamp, features map<string,double>")
    names = spark.createDataFrame([(1, 0, "b"), (1, 1, "a"), (1, 2, "never")], "study_id long, idx int, feature string")
    scaler = spark.createDataFrame([(1, "a", 1.0, 2.0, 0.0), (1, "b", 1.0, 4.0, 0.0), (1, "never", None, None, None)],
                                   "study_id long, feature string, center double, scale double, fill double")
    scaled = samples.scale_rows(rows, samples.scaler_arrays(scaler, names)).orderBy("ts").collect()
    assert [r["x"] for r in scaled] == [[0.0, 2.0, 0.0], [0.5, 0.0, 0.0]]


def test_wide_rows_of_studies_with_other_features_are_scaled_together(spark):
    rows = spark.createDataFrame([(1, 0, {}), (2, 0, {"b": 4.0, "a": 2.0}), (1, 1, {"a": 7.0, "b": None})],
                                 "study_id long, pos long, features map<string,double>").coalesce(1)
    names = spark.createDataFrame([(1, 0, "a"), (2, 0, "b"), (2, 1, "a")], "study_id long, idx int, feature string")
    scaler = names.selectExpr("study_id", "feature", "1D center", "2D scale", "0D fill")
    scaled = samples.scale_rows(rows, samples.scaler_arrays(scaler, names))
    assert "element_at" not in scaled._jdf.queryExecution().optimizedPlan().toString()  # that searches the whole map each time
    assert sorted((r["study_id"], r["pos"], r["x"]) for r in scaled.collect()) == [(1, 0, [0.0]), (1, 1, [3.0]), (2, 0, [1.5, 0.5])]


def test_trailing_correlation_of_gaps_and_constant_sides():
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(2, 60))
    x[7], y[20], y[30:45] = np.nan, np.nan, 0.1
    found = panel.trailing_correlation(x, y, 12, 6)
    for i in range(60):
        own = [(a, b) for a, b in zip(x[max(0, i - 11):i + 1], y[max(0, i - 11):i + 1]) if not math.isnan(a + b)]
        if len(own) < 6 or len({b for _, b in own}) == 1:
            assert math.isnan(found[i])
        else:
            assert found[i] == pytest.approx(np.corrcoef(np.array(own).T)[0, 1])


def test_class_balance(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 0), ("a", 0), ("a", 0), ("a", None), ("b", 1)], "k string, y_up int")
    found = {r["k"]: r for r in samples.class_balance(rows, ["k"]).collect()}
    assert found["a"][1:] == (5, 4, 1, 0.25, 3.0) and found["b"][1:] == (1, 1, 1, 1.0, 1.0)


def test_quantiles_of_ties_and_skewed_values(spark):
    values = [7.0] * 900 + [float(10 ** k) for k in range(8)]
    rows = spark.createDataFrame([("mixed", v) for v in values] + [("constant", 1.0)] * 1000, "k string, v double")
    found = {r["k"]: r for r in exact_quantiles(rows, ["k"], "v", {"low": 0.0005, "mid": 0.5, "high": 0.999},
                                                block_rows=3, bucket_rows=3).collect()}
    assert found["constant"][1:] == (1000, 1.0, 1.0, 1.0)
    at = 0.999 * 907
    ranked = sorted(values)
    high = ranked[int(at)] + (ranked[int(at) + 1] - ranked[int(at)]) * (at - int(at))
    assert found["mixed"]["n"] == 908 and found["mixed"]["mid"] == 7.0
    assert found["mixed"]["low"] == pytest.approx(1 + 6 * 0.0005 * 907)
    assert found["mixed"]["high"] == pytest.approx(high)
