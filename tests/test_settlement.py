"""Settled predictions on a few made-up bars."""

import datetime as dt

from candlewick.plans.settlement import next_returns, settle

DAY = [dt.datetime(2024, 1, 1 + k) for k in range(6)]


def test_outcomes_are_filled_corrected_and_left_open(spark):
    returns = spark.createDataFrame([("A", DAY[0], None), ("A", DAY[1], 0.02), ("A", DAY[3], -0.004), ("A", DAY[4], None), ("B", DAY[2], 0.5)],
                                    "asset string, ts timestamp, ret1 double")
    outcomes = next_returns(returns)
    nan = float("nan")
    rows = [(1, 1, DAY[0], None, None), (1, 1, DAY[0], None, None), (2, 1, DAY[0], 1, 0.0200001), (3, 1, DAY[0], 0, -0.02), (4, 1, DAY[1], None, nan),
            (5, 2, DAY[1], 0, -0.004), (6, 1, DAY[2], 1, 0.1), (7, 1, DAY[3], 1, 0.1), (8, 1, DAY[4], None, None), (9, 3, DAY[0], 1, 0.02)]
    preds = spark.createDataFrame([(i, run, "A", ts, y, ret) for i, run, ts, y, ret in rows],
                                  "pred_id long, run_id long, asset string, ts timestamp, y int, ret double")
    margins = spark.createDataFrame([(1, 0.01), (2, 0.0)], "run_id long, margin_tau double")
    got = {r["pred_id"]: (r["ret_now"], r["y_now"], r["state"]) for r in settle(preds, outcomes, margins).collect()}
    assert got == {
        1: (0.02, 1, "filled"), 2: (0.02, 1, "same"), 3: (0.02, 1, "changed"), 4: (-0.004, None, "filled"), 5: (-0.004, 0, "same"),
        6: (None, None, "open"), 7: (None, None, "open"), 8: (None, None, "open"), 9: (0.02, None, "same")}
