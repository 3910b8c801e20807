"""Isotonic calibration of probabilities.

Fitting is the pool-adjacent-violators algorithm on points pre-aggregated per
distinct probability (weight = count, target = mean label). It runs in two
levels so that no run's points have to sit in one task: PAV inside position
blocks of each run's sorted points, then PAV over the pooled pieces of all
blocks of the run. Pooling inside a block only merges neighbours that the
global solution merges too, so the result is the exact isotonic fit.

Applying the map interpolates linearly between the neighbouring knots and
clips outside them; the neighbours come from a blocked as-of lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators import series


def pool_adjacent_violators(weights: np.ndarray, targets: np.ndarray) -> list[tuple[int, int]]:
    """Blocks ``(start, end)`` (inclusive) of the weighted isotonic fit of
    ``targets`` in the given order."""
    starts, ends, wsum, vals = [], [], [], []
    for i, (w, t) in enumerate(zip(weights, targets)):
        starts.append(i)
        ends.append(i)
        wsum.append(float(w))
        vals.append(float(t))
        while len(vals) > 1 and vals[-2] > vals[-1]:
            w2 = wsum[-2] + wsum[-1]
            v2 = (wsum[-2] * vals[-2] + wsum[-1] * vals[-1]) / w2
            ends[-2] = ends[-1]
            wsum[-2], vals[-2] = w2, v2
            starts.pop()
            ends.pop()
            wsum.pop()
            vals.pop()
    return list(zip(starts, ends))


def _pool(key_cols: list[str], order_col: str, out_col: str):
    """Per group: PAV over rows sorted by ``order_col`` (weights ``_w``, sums
    ``_wy``); each row gets the ``order_col`` value of its piece's first row."""
    def pool(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_col)
        w = pdf["_w"].to_numpy(dtype="float64")
        wy = pdf["_wy"].to_numpy(dtype="float64")
        order = pdf[order_col].to_numpy()
        piece = np.empty(len(pdf), dtype="int64")
        for s, e in pool_adjacent_violators(w, wy / w):
            piece[s:e + 1] = order[s]
        out = {c: pdf[c].to_numpy() for c in key_cols}
        out[order_col] = order
        out[out_col] = piece
        return pd.DataFrame(out)
    return pool


def isotonic_knots(points: DataFrame, keys: Sequence[str], x: str = "prob", y: str = "y",
                   block_rows: int = series.DEFAULT_BLOCK_ROWS,
                   bucket_rows: int = series.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """One row per group and distinct ``x``: its ``weight`` (point count) and
    the fitted non-decreasing ``value``."""
    keys = list(keys)
    agg = points.groupBy(*keys, F.col(x).alias("_x")).agg(
        F.count(F.lit(1)).cast("double").alias("_w"),
        F.sum(F.col(y).cast("double")).alias("_wy"))
    numbered = series.number_rows(agg, keys, ["_x"], pos_col="_kp", rows_per_bucket=bucket_rows)
    numbered = numbered.withColumn("_kb", F.floor(F.col("_kp") / block_rows).cast("long"))
    key_fields = [points.schema[k] for k in keys]
    level1_schema = T.StructType(key_fields + [T.StructField("_kb", T.LongType()),
                                               T.StructField("_kp", T.LongType()),
                                               T.StructField("_piece", T.LongType())])
    level1 = (numbered.select(*keys, "_kb", "_kp", "_w", "_wy")
              .groupBy(*keys, "_kb")
              .applyInPandas(_pool(keys + ["_kb"], "_kp", "_piece"), level1_schema))
    with_piece = numbered.join(level1, keys + ["_kb", "_kp"])
    pieces = with_piece.groupBy(*keys, "_piece").agg(
        F.sum("_w").alias("_w"), F.sum("_wy").alias("_wy"))
    level2_schema = T.StructType(key_fields + [T.StructField("_piece", T.LongType()),
                                               T.StructField("_final", T.LongType())])
    level2 = pieces.groupBy(*keys).applyInPandas(_pool(keys, "_piece", "_final"),
                                                 level2_schema)
    final_values = (pieces.join(level2, keys + ["_piece"])
                    .groupBy(*keys, "_final")
                    .agg((F.sum("_wy") / F.sum("_w")).alias("value")))
    return (with_piece.join(level2, keys + ["_piece"])
            .join(final_values, keys + ["_final"])
            .select(*keys, F.col("_x").alias(x), F.col("_w").cast("long").alias("weight"),
                    "value"))


def apply_isotonic(df: DataFrame, knots: DataFrame, keys: Sequence[str], row_key: str,
                   x: str = "prob", out: str = "prob_cal", block_rows: int = series.DEFAULT_BLOCK_ROWS,
                   bucket_rows: int = series.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Map ``x`` through each group's knots: exact at a knot, linear between
    neighbouring knots, clipped to the end values outside. Rows of groups
    without knots (or with a NULL ``x``) get NULL. ``row_key`` must be a
    unique, non-null column of ``df``."""
    keys = list(keys)
    rows = df.withColumn("_row", F.col(row_key))
    knot_type = "struct<kx:double,kv:double>"
    queries = (rows.filter(F.col(x).isNotNull())
               .select(*keys, F.col(x).cast("double").alias("_x"), "_row",
                       F.lit(None).cast(knot_type).alias("_k")))
    marks = knots.select(*keys, F.col(x).cast("double").alias("_x"),
                         F.lit(None).cast(df.schema[row_key].dataType).alias("_row"),
                         F.struct(F.col(x).cast("double").alias("kx"),
                                  F.col("value").cast("double").alias("kv")).alias("_k"))
    # At equal x the knot sorts first (NULL _row), so a query on a knot reads
    # that knot's value exactly.
    both = queries.unionByName(marks)
    numbered = series.number_rows(both, keys, ["_x", "_row"], pos_col="_ap",
                                  rows_per_bucket=bucket_rows)
    filled = series.fill_from_neighbours(numbered, keys, "_k", "_lo", "_hi", pos_col="_ap",
                                         block_rows=block_rows)
    lo, hi, xv = F.col("_lo"), F.col("_hi"), F.col("_x")
    span = hi["kx"] - lo["kx"]
    interp = lo["kv"] + (hi["kv"] - lo["kv"]) * F.try_divide(xv - lo["kx"], span)
    value = (F.when(lo.isNull() & hi.isNull(), F.lit(None))
             .when(lo.isNull(), hi["kv"])
             .when(hi.isNull() | (xv == lo["kx"]), lo["kv"])
             .otherwise(interp))
    mapped = filled.filter(F.col("_row").isNotNull()).select("_row", value.alias(out))
    return rows.join(mapped, "_row", "left").drop("_row")
