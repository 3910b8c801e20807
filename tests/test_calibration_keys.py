"""Calibration keeps row keys of any type."""

from candlewick.operators.calibration import apply_isotonic


def test_text_row_keys(spark):
    rows = spark.createDataFrame([("1/test/5", 1, 0.5), ("1/test/6", 1, 0.9)], "pred_id string, run_id long, prob double")
    knots = spark.createDataFrame([(1, 0.4, 0.0), (1, 0.6, 1.0)], "run_id long, prob double, value double")
    found = apply_isotonic(rows, knots, ["run_id"], row_key="pred_id").collect()
    assert {r["pred_id"]: round(r["prob_cal"], 9) for r in found} == {"1/test/5": 0.5, "1/test/6": 1.0}
