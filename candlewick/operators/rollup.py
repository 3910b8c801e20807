"""Coarser bars from finer ones.

Fast assets are quoted every few seconds and others once a day; rolled up to
one bar a day they meet on the same times and can share a study panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
CLOSING_MICROS = DAY_MICROS - 1_000  # daily exports close a day at 23:59:59.999 UTC


def closing_time(ts: Column) -> Column:
    """The last millisecond of the UTC day of ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(DAY_MICROS)) + F.lit(CLOSING_MICROS))


def daily_bars(bars: DataFrame) -> DataFrame:
    """One bar per asset and UTC day that has any, keyed by the day's closing time.

    The first open, highest high, lowest low, summed volume and the last value
    of the other columns count, each over its non-null values; a column without
    a value that day is null. ``bars`` is the number of bars rolled up. Partial
    results are combined before the shuffle, so a fast asset costs one row per
    task and day.
    """

    def last(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("ts"))).alias(name)

    rolled = bars.withColumn("_day", closing_time(F.col("ts"))).groupBy("asset", "_day").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("ts"))).alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"), last("close"),
        F.sum("volume").alias("volume"), last("marketCap"), last("circulatingSupply"),
        F.count(F.lit(1)).alias("bars"))
    return rolled.withColumnRenamed("_day", "ts")
