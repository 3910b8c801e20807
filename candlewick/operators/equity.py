"""Running results of a traded strategy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators import series


def equity_curve(trades: DataFrame, keys: Sequence[str], order: Sequence[str],
                 block_rows: int = series.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add the strategy's running totals to rows with ``position``, ``pnl`` and ``ret``.

    ``equity`` and ``hold`` are the profit so far of the strategy and of holding
    throughout, ``drawdown`` is how far equity lies below its highest value yet
    (the start counts as 0) and ``changes`` counts the positions taken so far.
    Each block of rows is summed on its own and then shifted by the totals of
    the blocks before it, so a long run is spread over many tasks.
    """
    keys, pos, block = list(keys), "_curve_pos", "_curve_block"
    numbered = series.number_rows(trades, keys, order, pos_col=pos)
    halo = series.with_halo(numbered, pos_col=pos, before=1, block_rows=block_rows)
    before = F.lag("position", 1).over(series.block_window(keys, pos))
    rows = (series.core_rows(halo.withColumn(
                "_changed", ((F.col(pos) == 0) | (F.col("position") != before)).cast("long")))
            .withColumn(block, F.floor(F.col(pos) / block_rows).cast("long")))
    so_far = Window.partitionBy(*keys, block).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    inside = (rows.withColumns({"equity": F.sum("pnl").over(so_far), "hold": F.sum("ret").over(so_far),
                                "changes": F.sum("_changed").over(so_far)})
              .withColumn("_peak", F.max("equity").over(so_far)))
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)

    def total_before(name: str):
        return F.coalesce(F.sum(name).over(earlier), F.lit(0))

    carried = (inside.groupBy(*keys, block)
               .agg(F.sum("pnl").alias("_pnl"), F.sum("ret").alias("_ret"), F.sum("_changed").alias("_chg"),
                    F.max("_peak").alias("_top"))
               .withColumns({"_equity0": total_before("_pnl"), "_hold0": total_before("_ret"),
                             "_changes0": total_before("_chg")})
               .withColumn("_peak0", F.greatest(F.lit(0.0), F.max(F.col("_equity0") + F.col("_top")).over(earlier)))
               .select(*keys, block, "_equity0", "_hold0", "_changes0", "_peak0"))
    equity = F.col("equity") + F.col("_equity0")
    peak = F.greatest(F.col("_peak0"), F.col("_peak") + F.col("_equity0"))
    return (inside.join(carried, [*keys, block])
            .withColumns({"drawdown": equity - peak, "equity": equity, "hold": F.col("hold") + F.col("_hold0"),
                          "changes": F.col("changes") + F.col("_changes0")})
            .drop(pos, block, "_changed", "_peak", "_equity0", "_hold0", "_changes0", "_peak0"))
