"""Exact and approximate quantiles per group, optionally weighted.

The exact path never holds a group's values in one task: equal values are
first added up to one row, then the distinct values are ranked with the blocked :func:`~candlewick.operators.series.number_rows`, cumulative
weights come from a blocked running sum, and the order statistics at the two
ranks around ``q * (N - 1)`` are picked by one aggregation. Weighted
quantiles equal plain quantiles of the multiset in which each value appears
``weight`` times.

The approximate path uses Spark's ``percentile_approx`` sketch, whose memory
per group is bounded by its accuracy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators import series

# Sketch accuracy: rank error at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    qs: Mapping[str, float], weight: str | None = None,
                    block_rows: int = series.DEFAULT_BLOCK_ROWS,
                    bucket_rows: int = series.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Per group: ``n`` (total weight of non-null values) and one column per
    ``qs`` entry holding the linearly interpolated quantile at position
    ``q * (n - 1)`` (0-based) of the sorted (weight-expanded) values.

    Only groups with at least one counted value appear.
    """
    keys = list(keys)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    vals = (df.select(*keys, F.col(value).cast("double").alias("_v"), w.alias("_w"))
            .filter(F.col("_v").isNotNull() & (F.col("_w") > 0))
            .groupBy(*keys, "_v").agg(F.sum("_w").alias("_w")))
    ranked = series.number_rows(vals, keys, ["_v"], pos_col="_qp", rows_per_bucket=bucket_rows)
    cum = series.running_sum(ranked, keys, "_w", "_cum", pos_col="_qp", block_rows=block_rows)
    totals = vals.groupBy(*keys).agg(F.sum("_w").alias("n"))
    joined = cum.join(totals, keys)
    before = F.col("_cum") - F.col("_w")
    aggs = []
    for name, q in qs.items():
        h = F.lit(float(q)) * (F.col("n") - 1).cast("double")
        lo, hi = F.floor(h), F.ceil(h)
        aggs += [
            F.max(F.when((before <= lo) & (lo < F.col("_cum")), F.col("_v"))).alias(f"_lo_{name}"),
            F.max(F.when((before <= hi) & (hi < F.col("_cum")), F.col("_v"))).alias(f"_hi_{name}"),
            F.first(h - lo).alias(f"_f_{name}"),
        ]
    picked = joined.groupBy(*keys, "n").agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col("n").cast("long").alias("n")]
    for name in qs:
        lo_v, hi_v, frac = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_f_{name}")
        out.append(F.when(frac == 0, lo_v).otherwise(lo_v + (hi_v - lo_v) * frac).alias(name))
    return picked.select(*out)


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     qs: Mapping[str, float], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per group: exact ``n`` and sketch quantiles (each an observed value
    whose rank is within ``n / accuracy`` of the target)."""
    keys = list(keys)
    v = F.col(value).cast("double")
    names = list(qs)
    agg = (df.filter(v.isNotNull()).groupBy(*keys)
           .agg(F.count(v).alias("n"),
                F.percentile_approx(v, [float(qs[k]) for k in names], accuracy).alias("_qs")))
    return agg.select(*keys, F.col("n").cast("long"),
                      *[F.col("_qs")[i].alias(k) for i, k in enumerate(names)])
