"""Centred moving average with the edge values repeated.

For a series of ``n`` values and a nominal width ``k``: unchanged when
``n <= 2`` or ``k <= 1``; otherwise ``k = min(k, n)``, an even ``k`` grows by
one (or shrinks by one when it equals ``n``), ``p = k div 2`` and the output
at position ``i`` is the mean of the values at ``clamp(j, 0, n-1)`` for
``j = i-p .. i+p``. Any NULL inside that (clamped) frame gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators import series


def effective_width(n: Column, k: int) -> Column:
    """The odd frame width actually used for a series of ``n`` values."""
    kk = F.least(F.lit(k), n)
    return F.when(kk % 2 == 1, kk).when(kk == n, kk - 1).otherwise(kk + 1)


def centred_smooth(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   out: str, k: int = 5, pos_col: str | None = None,
                   block_rows: int = series.DEFAULT_BLOCK_ROWS,
                   bucket_rows: int = series.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``out``, the centred edge-repeating mean of ``value`` per series.

    Positions come from ``pos_col`` when given, else from ``order``.
    """
    keys = list(keys)
    if pos_col is None:
        numbered = series.number_rows(df, keys, order, pos_col="_spos",
                                      rows_per_bucket=bucket_rows)
        pos_col = "_spos"
        drop_pos = True
    else:
        numbered = df
        drop_pos = False
    half = k // 2 + 1
    v = F.col(value).cast("double")
    ends = numbered.groupBy(*keys).agg(
        (F.max(pos_col) + 1).alias("_n"),
        F.min_by(v, F.col(pos_col)).alias("_first"),
        F.max_by(v, F.col(pos_col)).alias("_last"))
    halo = series.with_halo(numbered, pos_col=pos_col, before=half, after=half,
                            block_rows=max(block_rows, 2 * half + 1))
    w = series.block_window(keys, pos_col).rowsBetween(-half, half)
    framed = series.core_rows(halo.withColumn(
        "_frame", F.collect_list(F.struct(F.col(pos_col).alias("p"), v.alias("v"))).over(w)))
    framed = framed.join(ends, keys)
    n = F.col("_n")
    kk = effective_width(n, k)
    p = F.floor(kk / 2)
    i = F.col(pos_col)
    inside = F.filter("_frame", lambda e: F.abs(e["p"] - i) <= p)
    total = F.aggregate(inside, F.lit(0.0), lambda acc, e: acc + e["v"])
    nulls = F.size(F.filter(inside, lambda e: e["v"].isNull()))
    left = F.greatest(p - i, F.lit(0))
    right = F.greatest(i + p - (n - 1), F.lit(0))
    edge_null = ((left > 0) & F.col("_first").isNull()) | ((right > 0) & F.col("_last").isNull())
    edge_sum = (F.when(left > 0, left * F.col("_first")).otherwise(F.lit(0.0))
                + F.when(right > 0, right * F.col("_last")).otherwise(F.lit(0.0)))
    smooth = F.when((nulls > 0) | edge_null, F.lit(None)).otherwise((total + edge_sum) / kk)
    result = F.when((n <= 2) | F.lit(k <= 1), v).otherwise(smooth)
    out_df = framed.withColumn(out, result).drop("_frame", "_n", "_first", "_last")
    return out_df.drop("_spos") if drop_pos else out_df
