"""Indicator formulas on six hand-made bars, and blocked == unblocked."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from candlewick.operators import indicators as ind
from candlewick.operators.recursive import exponential_smooth
from candlewick.operators.series import number_rows
from candlewick.operators.smoothing import centred_smooth

HIGH = [11, 12, 11, 13, 12.5, 10]
LOW = [9, 10, 8, 11, 11.5, 8]
CLOSE = [10, 11, 9, 12, 12, 9]
VOLUME = [100, 200, 100, 400, 0, 200]

EXPECTED = {
    "ret1": [None, 0.095310, -0.200671, 0.287682, 0.0, -0.287682],
    "ret5": [None, None, None, None, None, -0.105361],
    "vol10": [None, None, None, 0.246001, 0.203145, 0.230572],
    "ma7": [None, None, 10, 10.5, 10.8, 10.5],
    "ma21": [None, None, None, None, 10.8, 10.5],
    "hlrng": [None, 0.2, 0.272727, 0.222222, 0.083333, 0.166667],
    "tr": [2, 2, 3, 4, 1, 4],
    "atr14": [None, None, None, None, 2.4, 2.666667],
    "volchg1": [None, 0.693147, -0.693147, 1.386294, None, None],
    "obv": [0, 200, 100, 500, 500, 300],
    "vol_z": [None, None, None, None, -1.055009, 0.243975],
    "ema12": [10, 10.153846, 9.976331, 10.287665, 10.551101, 10.312470],
    "ema26": [10, 10.074074, 9.994513, 10.143068, 10.280618, 10.185758],
    "macd": [0, 0.079772, -0.018182, 0.144597, 0.270483, 0.126713],
    "rsi14": [None, 100, 86.666667, 89.029536, 89.029536, 73.851092],
}


def _bars(spark, asset="A", closes=CLOSE):
    start = dt.datetime(2024, 1, 1, 23, 59, 59, 999000)
    rows = [(asset, start + dt.timedelta(days=i), 10.0, float(HIGH[i % 6]), float(LOW[i % 6]),
             float(c) if c is not None else None, float(VOLUME[i % 6]), 1.0, 1.0)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "asset string, ts timestamp, open double, high double, "
                                       "low double, close double, volume double, "
                                       "marketCap double, circulatingSupply double")


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


def test_golden_six_bars(spark):
    got = ind.indicator_table(_bars(spark)).orderBy("ts").collect()
    for col, want in EXPECTED.items():
        values = [r[col] for r in got]
        assert all(_close(g, w) for g, w in zip(values, want)), (col, values)
    assert [r["mask"] for r in got] == [1.0] * 6


def test_blocked_equals_unblocked(spark):
    # Two series, one much longer, with missing closes scattered through it.
    closes = [None if i % 17 == 5 else 100 + 10 * math.sin(i / 3.0) for i in range(400)]
    bars = _bars(spark, "LONG", closes).unionByName(_bars(spark, "SHORT", CLOSE))
    small = ind.indicator_table(bars, block_rows=23, bucket_rows=11)
    whole = ind.indicator_table(bars)
    cols = ind.INDICATOR_COLUMNS
    j = small.alias("a").join(whole.alias("b"), ["asset", "ts"])
    assert j.count() == bars.count()
    for c in cols:
        diff = j.filter(~((F.col(f"a.{c}").isNull() & F.col(f"b.{c}").isNull())
                          | (F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= 1e-9)))
        assert diff.count() == 0, c


def test_ema_gap_rule_and_flat_rsi(spark):
    df = spark.createDataFrame([("A", 0, 8.0), ("A", 1, None), ("A", 2, 16.0)],
                               "asset string, pos long, x double")
    got = exponential_smooth(df, ["asset"], {"y": ("x", 2.0 / 8.0)}).orderBy("pos").collect()
    assert [round(r["y"], 6) for r in got] == [8.0, 8.0, 10.461538]
    flat = ind.indicator_table(_bars(spark, closes=[5.0] * 8)).orderBy("ts").collect()
    assert flat[0]["rsi14"] is None and all(r["rsi14"] == 0.0 for r in flat[1:])


def test_centred_smooth_edges(spark):
    df = spark.createDataFrame([("A", i, float(c)) for i, c in enumerate(CLOSE)],
                               "asset string, i long, close double")
    got = centred_smooth(df, ["asset"], ["i"], "close", "s", k=5).orderBy("i").collect()
    assert [round(r["s"], 6) for r in got] == [10, 10.4, 10.8, 10.6, 10.2, 10.2]
    two = centred_smooth(df.filter("i < 2"), ["asset"], ["i"], "close", "s", k=5).collect()
    assert sorted(r["s"] for r in two) == [10.0, 11.0]


@pytest.mark.parametrize("missing", [("high", "low"), ("volume",)])
def test_missing_inputs_leave_dependent_indicators_null(spark, missing):
    bars = _bars(spark).withColumns({c: F.lit(None).cast("double") for c in missing})
    got = ind.indicator_table(bars).collect()
    deps = ind.NEEDS_HIGH_LOW if "high" in missing else ["volchg1", "vol_z"]
    assert all(r[c] is None for r in got for c in deps)


def test_ordinary_series_are_shuffled_once(spark):
    table = ind.asset_features(_bars(spark))
    assert table._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
