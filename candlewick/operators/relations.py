"""How closely assets move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_COMMON_ROWS = 30
TOP_RELATED = 10
# Correlations that agree to this many digits are ties: the last digits depend
# on the order in which tasks are combined.
TIE_DIGITS = 12


def related_assets(returns: DataFrame, targets: DataFrame, top: int = TOP_RELATED,
                   min_rows: int = MIN_COMMON_ROWS) -> DataFrame:
    """The ``top`` assets whose returns correlate most strongly with each target's.

    ``returns`` is ``(asset, ts, ret1)`` and ``targets`` ``(target)``. Only exactly
    equal times with both returns present count; pairs with fewer than
    ``min_rows`` of them, or with a constant side, are left out. Strong negative
    correlation ranks as high as positive; ties go to the name that sorts first.
    """
    known = returns.filter(F.col("ret1").isNotNull())
    own = (known.join(targets.distinct(), F.col("asset") == F.col("target"))
           .select("target", "ts", F.col("ret1").alias("own")))
    pairs = (own.join(known.select("ts", F.col("asset").alias("other"), F.col("ret1").alias("theirs")), "ts")
             .filter(F.col("other") != F.col("target")))
    scored = pairs.groupBy("target", "other").agg(
        F.count(F.lit(1)).alias("n"),
        # Unlike corr(), this gives null and not an error for a constant side.
        F.try_divide(F.covar_pop("own", "theirs"), F.stddev_pop("own") * F.stddev_pop("theirs")).alias("corr"),
        ((F.min("own") < F.max("own")) & (F.min("theirs") < F.max("theirs"))).alias("_varies"))
    strongest = Window.partitionBy("target").orderBy(
        F.round(F.abs("corr"), TIE_DIGITS).desc(), F.col("other"))
    return (scored.filter((F.col("n") >= min_rows) & F.col("_varies"))
            .withColumn("rank", F.row_number().over(strongest)).filter(F.col("rank") <= top)
            .select("target", "rank", "other", "n", "corr"))
