"""The blocked ordered-series helpers equal plain per-series windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewick.operators import series


def _frame(spark, n_keys=3, n_rows=60, seed=7):
    rng = random.Random(seed)
    rows = []
    for k in range(n_keys):
        # one series much longer than the others, like a fast asset
        for i in range(n_rows * (5 if k == 0 else 1)):
            v = None if rng.random() < 0.2 else rng.uniform(-5, 5)
            rows.append((f"k{k}", i * 10 + rng.randint(0, 5), v))
    return spark.createDataFrame(rows, "key string, t long, v double").dropDuplicates(["key", "t"])


def test_number_rows_matches_row_number(spark):
    df = _frame(spark)
    got = series.number_rows(df, ["key"], ["t"], rows_per_bucket=7)
    plain = df.withColumn("want", F.row_number().over(Window.partitionBy("key").orderBy("t")) - 1)
    bad = got.join(plain, ["key", "t"]).filter(F.col("pos") != F.col("want")).count()
    assert bad == 0 and got.count() == df.count()


def test_halo_windows_equal_plain_windows(spark):
    df = series.number_rows(_frame(spark), ["key"], ["t"], rows_per_bucket=5)
    halo = series.with_halo(df, before=4, after=1, block_rows=6)
    w = series.block_window(["key"])
    blocked = series.core_rows(halo.withColumns({
        "s": F.sum("v").over(w.rowsBetween(-4, 0)),
        "nxt": F.lead("v", 1).over(w)}))
    pw = Window.partitionBy("key").orderBy("pos")
    plain = df.withColumns({"s2": F.sum("v").over(pw.rowsBetween(-4, 0)),
                            "nxt2": F.lead("v", 1).over(pw)})
    joined = blocked.join(plain.select("key", "pos", "s2", "nxt2"), ["key", "pos"])
    assert joined.count() == df.count()
    assert joined.filter(~F.col("s").eqNullSafe(F.col("s2"))
                         | ~F.col("nxt").eqNullSafe(F.col("nxt2"))).count() == 0


def test_running_sum_and_neighbour_fill(spark):
    df = series.number_rows(_frame(spark), ["key"], ["t"], rows_per_bucket=5)
    got = series.running_sum(df, ["key"], "v", "cum", block_rows=4)
    got = series.fill_from_neighbours(got, ["key"], "v", "prev", "next", block_rows=4)
    pw = Window.partitionBy("key").orderBy("pos")
    want = df.withColumns({
        "cum2": F.sum(F.coalesce("v", F.lit(0.0))).over(pw.rowsBetween(Window.unboundedPreceding, 0)),
        "prev2": F.last("v", True).over(pw.rowsBetween(Window.unboundedPreceding, 0)),
        "next2": F.first("v", True).over(pw.rowsBetween(0, Window.unboundedFollowing))})
    j = got.join(want.select("key", "pos", "cum2", "prev2", "next2"), ["key", "pos"])
    assert j.filter(F.abs(F.col("cum") - F.col("cum2")) > 1e-9).count() == 0
    assert j.filter(~F.col("prev").eqNullSafe(F.col("prev2"))
                    | ~F.col("next").eqNullSafe(F.col("next2"))).count() == 0
