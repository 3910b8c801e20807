"""Ordered-series toolkit that never funnels one series into one task.

Market series are long and skewed: one fast asset (or one study that holds
it) can own a large share of all rows. ``Window.partitionBy(asset)`` would put
that whole series in a single task, so every row-ordered computation in the
library goes through the helpers here instead:

* :func:`number_rows` gives each row its exact 0-based position within its
  series. Rows are first spread over value-range buckets sized from per-series
  statistics, counted per bucket, and the bucket counts are prefix-summed on a
  table that is ``rows_per_bucket`` times smaller than the data.
* :func:`with_halo` cuts each series into fixed-size position blocks and copies
  the last ``before`` rows of the previous block (and the first ``after`` rows
  of the next one) into each block, so bounded frames and lags computed inside
  ``partitionBy(keys, block)`` equal the plain per-series window.
* :func:`running_sum` turns a per-block cumulative sum into a whole-series one
  by adding block offsets.

All of them are exact; block and bucket sizes only change parallelism.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "pos"
BLOCK = "_block"
HALO = "_halo"

# Rows per bucket when numbering and rows per block for windowed work. Large
# enough that a block is a healthy task, small enough that a hot series spreads
# across many tasks.
DEFAULT_BUCKET_ROWS = 200_000
DEFAULT_BLOCK_ROWS = 500_000


def _order_number(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType.typeName()
    if dtype in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(F.col(col).cast("timestamp")).cast("double")
    if dtype == "date":
        return F.unix_date(F.col(col)).cast("double")
    return F.col(col).cast("double")


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                pos_col: str = POS,
                rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``pos_col``: the row's 0-based position within its ``keys`` series.

    Rows are ordered by ``order`` (the first column must be numeric, a date or
    a timestamp; later columns only break ties). The first order column must
    not be NULL. Equivalent to ``row_number() - 1`` over
    ``partitionBy(keys).orderBy(order)`` but without a single-task partition
    per series.
    """
    keys = list(keys)
    order = list(order)
    o = "_ord_num"
    with_num = df.dropna(subset=keys).withColumn(o, _order_number(df, order[0]))
    # Only series of more than one bucket are looked up. There are at most as many
    # as buckets, so the rows need not be shuffled for it.
    stats = (with_num.groupBy(*keys)
             .agg(F.min(o).alias("_lo"), F.max(o).alias("_hi"),
                  F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") > rows_per_bucket)
             .withColumn("_nb", F.ceil(F.col("_n") / F.lit(float(rows_per_bucket)))))
    span = F.col("_hi") - F.col("_lo")
    bucket = F.when(F.col("_nb").isNull() | (span <= 0), F.lit(0)).otherwise(
        F.least(F.col("_nb") - 1,
                F.floor((F.col(o) - F.col("_lo")) / span * F.col("_nb")))
    ).cast("long")
    bucketed = (with_num.join(F.broadcast(stats.drop("_n")), keys, "left")
                .withColumn("_bucket", bucket))
    counts = (bucketed.filter(F.col("_nb").isNotNull())
              .groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_cnt")))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.sum("_cnt").over(before)).drop("_cnt")
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (bucketed.drop("_lo", "_hi", "_nb").join(F.broadcast(offsets), keys + ["_bucket"], "left")
            .withColumn(pos_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.row_number().over(within) - 1)
                        .cast("long"))
            .drop("_bucket", "_offset", o))


def with_halo(df: DataFrame, pos_col: str = POS, before: int = 0, after: int = 0,
              block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Assign position blocks and copy neighbour rows in as halo rows.

    Adds ``_block`` (``pos div block_rows``) and ``_halo`` (True for copies).
    Rows within ``before`` positions of the next block's start are copied into
    it; rows within ``after`` positions of the previous block's end are copied
    into that block. Compute over ``partitionBy(keys, "_block")`` ordered by
    ``pos_col`` and then keep ``~_halo`` rows.
    """
    if block_rows <= max(before, after):
        raise ValueError("block_rows must exceed the halo width")
    b = F.floor(F.col(pos_col) / block_rows).cast("long")
    offset = F.col(pos_col) - b * block_rows
    entries = [F.struct(b.alias("b"), F.lit(False).alias("h"))]
    if before > 0:
        entries.append(F.when(offset >= block_rows - before,
                              F.struct((b + 1).alias("b"), F.lit(True).alias("h"))))
    if after > 0:
        entries.append(F.when((offset < after) & (b > 0),
                              F.struct((b - 1).alias("b"), F.lit(True).alias("h"))))
    copies = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return (df.withColumn("_copy", F.explode(copies))
            .withColumn(BLOCK, F.col("_copy.b"))
            .withColumn(HALO, F.col("_copy.h"))
            .drop("_copy"))


def core_rows(df: DataFrame) -> DataFrame:
    """Drop halo copies and the block bookkeeping columns."""
    return df.filter(~F.col(HALO)).drop(BLOCK, HALO)


def block_window(keys: Sequence[str], pos_col: str = POS):
    """The window spec to use on :func:`with_halo` output."""
    return Window.partitionBy(*keys, BLOCK).orderBy(pos_col)


def running_sum(df: DataFrame, keys: Sequence[str], value: str, out: str,
                pos_col: str = POS,
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``out`` = sum of ``value`` over the series' rows up to and including
    this one (NULL values count as 0), computed block by block."""
    keys = list(keys)
    blk = "_sum_block"
    v = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    blocked = df.dropna(subset=keys).withColumn(blk, F.floor(F.col(pos_col) / block_rows).cast("long"))
    totals = blocked.groupBy(*keys, blk).agg(F.sum(v).alias("_blk_total"))
    earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(
        Window.unboundedPreceding, -1)
    # First blocks have nothing before them, and the others are few.
    offsets = totals.withColumn("_blk_offset", F.sum("_blk_total").over(earlier)).drop("_blk_total").filter(F.col(blk) > 0)
    upto = Window.partitionBy(*keys, blk).orderBy(pos_col).rowsBetween(
        Window.unboundedPreceding, 0)
    return (blocked.join(F.broadcast(offsets), keys + [blk], "left")
            .withColumn(out, F.coalesce(F.col("_blk_offset"), F.lit(0.0)) + F.sum(v).over(upto))
            .drop(blk, "_blk_offset"))


def series_stats(df: DataFrame, keys: Sequence[str], pos_col: str = POS) -> DataFrame:
    """Per series: number of rows ``_n`` (positions are 0 .. _n - 1)."""
    return df.groupBy(*keys).agg((F.max(pos_col) + 1).alias("_n"))


def fill_from_neighbours(df: DataFrame, keys: Sequence[str], value: str, prev_out: str,
                         next_out: str, pos_col: str = POS,
                         block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """For every row, the nearest non-null ``value`` at or before it
    (``prev_out``) and at or after it (``next_out``) in position order.

    This is the as-of lookup in both directions, computed per block with a
    carry from the neighbouring blocks' last/first non-null value.
    """
    keys = list(keys)
    blk = "_fill_block"
    v = F.col(value)
    blocked = df.withColumn(blk, F.floor(F.col(pos_col) / block_rows).cast("long"))
    edges = blocked.groupBy(*keys, blk).agg(
        F.max_by(v, F.when(v.isNotNull(), F.col(pos_col))).alias("_blk_last"),
        F.min_by(v, F.when(v.isNotNull(), F.col(pos_col))).alias("_blk_first"))
    ordered = Window.partitionBy(*keys).orderBy(blk)
    carries = edges.select(
        *keys, blk,
        F.last("_blk_last", ignorenulls=True).over(
            ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_prev"),
        F.first("_blk_first", ignorenulls=True).over(
            ordered.rowsBetween(1, Window.unboundedFollowing)).alias("_carry_next"))
    # Both directions use growing frames (cheap to maintain), the backward
    # one over the reversed order.
    forward = Window.partitionBy(*keys, blk).orderBy(F.col(pos_col).asc()).rowsBetween(
        Window.unboundedPreceding, 0)
    backward = Window.partitionBy(*keys, blk).orderBy(F.col(pos_col).desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    return (blocked.join(carries, keys + [blk])
            .withColumn(prev_out, F.coalesce(F.last(v, ignorenulls=True).over(forward),
                                             F.col("_carry_prev")))
            .withColumn(next_out, F.coalesce(F.last(v, ignorenulls=True).over(backward),
                                             F.col("_carry_next")))
            .drop(blk, "_carry_prev", "_carry_next"))
