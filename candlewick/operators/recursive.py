"""Exponential smoothing (EMA-style recursions) as a blocked parallel scan.

The recursion, per series in position order, is

* before the first non-null input: NULL;
* the first non-null input ``x`` gives ``y = x``;
* a NULL input repeats the previous ``y``;
* a non-null ``x`` coming ``g`` rows after the previous non-null input gives
  ``y = c*y_prev + (1-c)*x`` with ``c = (1-a)^g / ((1-a)^g + a)``
  (``y = (1-a)*y_prev + a*x`` without gaps).

There is no exponential window in Spark SQL, and a whole-series fold would run
in one task. The scan is therefore split:

1. per position block (``applyInPandas`` on ``(keys, block)``), a cold-start
   run ``r`` that seeds with the block's first input, and the run ``k`` of the
   same recursion on the unit impulse at that first input. The recursion is
   linear in its seed, so the true output is ``r + k * delta`` where
   ``delta = c_first * (y_carry - x_first)``;
2. per series, a fold over the (few) block summaries to get each block's
   carry ``y_carry`` and the gap to its first input;
3. a JVM-side projection applying the carry to every row.

Only block summaries - one row per ``block_rows`` rows - are folded
sequentially.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.series import DEFAULT_BLOCK_ROWS, POS


def smoothing_alpha_for_span(span: float) -> float:
    """Smoothing factor of an exponential moving average with this span."""
    return 2.0 / (span + 1.0)


def _ewm(values: np.ndarray, alpha: float) -> np.ndarray:
    """Adjust-free exponential recursion with positional gap handling."""
    return (pd.Series(values, dtype="float64")
            .ewm(alpha=alpha, adjust=False, ignore_na=False).mean().to_numpy())


def _block_runs(specs: list[tuple[str, str, float]], key_cols: list[str], pos_col: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(pos_col)
        out = {c: pdf[c].to_numpy() for c in key_cols}
        out["_blk"] = pdf["_blk"].to_numpy()
        out[pos_col] = pdf[pos_col].to_numpy()
        for name, src, alpha in specs:
            x = pdf[src].to_numpy(dtype="float64", na_value=np.nan)
            r = _ewm(x, alpha)
            obs = ~np.isnan(x)
            impulse = np.where(obs, 0.0, np.nan)
            if obs.any():
                impulse[np.argmax(obs)] = 1.0
            k = _ewm(impulse, alpha)
            out[f"{name}__r"] = r
            out[f"{name}__k"] = k
        return pd.DataFrame(out)
    return run


def _fold_blocks(specs: list[tuple[str, str, float]], key_cols: list[str]):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_blk")
        rows = {c: pdf[c].to_numpy() for c in key_cols}
        rows["_blk"] = pdf["_blk"].to_numpy()
        for name, _src, alpha in specs:
            y0 = pdf[f"{name}__y0"].to_numpy(dtype="float64", na_value=np.nan)
            p0 = pdf[f"{name}__p0"].to_numpy(dtype="float64", na_value=np.nan)
            first_pos = pdf[f"{name}__first_pos"].to_numpy(dtype="float64", na_value=np.nan)
            first_x = pdf[f"{name}__first_x"].to_numpy(dtype="float64", na_value=np.nan)
            last_pos = pdf[f"{name}__last_pos"].to_numpy(dtype="float64", na_value=np.nan)
            end_r = pdf[f"{name}__end_r"].to_numpy(dtype="float64", na_value=np.nan)
            end_k = pdf[f"{name}__end_k"].to_numpy(dtype="float64", na_value=np.nan)
            carry = np.full(len(pdf), np.nan)
            delta = np.zeros(len(pdf))
            y, y_pos = (y0[0], p0[0]) if len(pdf) else (np.nan, np.nan)
            for i in range(len(pdf)):
                carry[i] = y
                if np.isnan(first_pos[i]):
                    continue
                if np.isnan(y):
                    d = 0.0
                else:
                    decay = (1.0 - alpha) ** (first_pos[i] - y_pos)
                    c = decay / (decay + alpha)
                    d = c * (y - first_x[i])
                delta[i] = d
                y = end_r[i] + end_k[i] * d
                y_pos = last_pos[i]
            rows[f"{name}__carry"] = carry
            rows[f"{name}__delta"] = delta
        return pd.DataFrame(rows)
    return fold


def exponential_smooth(df: DataFrame, keys: Sequence[str],
                       specs: Mapping[str, tuple[str, float]],
                       pos_col: str = POS,
                       block_rows: int = DEFAULT_BLOCK_ROWS,
                       initial: DataFrame | None = None) -> DataFrame:
    """Add one smoothed column per ``specs`` entry ``out -> (input, alpha)``.

    ``df`` must carry the series position ``pos_col`` (see
    :func:`candlewick.operators.series.number_rows`). ``initial`` optionally
    resumes series from a saved state: per key, ``{out}__y0`` (the smoothed
    value before the first row of ``df``) and ``{out}__p0`` (the position of
    the last non-null input behind it).
    """
    keys = list(keys)
    spec_list = [(name, src, float(alpha)) for name, (src, alpha) in specs.items()]
    srcs = sorted({src for _n, src, _a in spec_list})
    blocked = df.withColumn("_blk", F.floor(F.col(pos_col) / block_rows).cast("long"))

    key_fields = [df.schema[k] for k in keys]
    run_fields = list(key_fields) + [T.StructField("_blk", T.LongType()),
                                     T.StructField(pos_col, T.LongType())]
    for name, _src, _a in spec_list:
        run_fields += [T.StructField(f"{name}__r", T.DoubleType()),
                       T.StructField(f"{name}__k", T.DoubleType())]
    runs = (blocked.select(*keys, "_blk", pos_col,
                           *[F.col(s).cast("double").alias(s) for s in srcs])
            .groupBy(*keys, "_blk")
            .applyInPandas(_block_runs(spec_list, keys, pos_col), T.StructType(run_fields)))

    # Block summaries: first/last non-null input and the block-end runs.
    src_of = {name: src for name, src, _a in spec_list}
    inputs = blocked.select(*keys, "_blk", pos_col, *srcs)
    aggs = []
    for name, _src, _a in spec_list:
        x = F.col(src_of[name])
        aggs += [F.min(F.when(x.isNotNull(), F.col(pos_col))).alias(f"{name}__first_pos"),
                 F.min_by(x, F.when(x.isNotNull(), F.col(pos_col))).alias(f"{name}__first_x"),
                 F.max(F.when(x.isNotNull(), F.col(pos_col))).alias(f"{name}__last_pos")]
    first_last = inputs.groupBy(*keys, "_blk").agg(*aggs)
    ends = runs.groupBy(*keys, "_blk").agg(*[
        expr for name, _s, _a in spec_list
        for expr in (F.max_by(f"{name}__r", pos_col).alias(f"{name}__end_r"),
                     F.max_by(f"{name}__k", pos_col).alias(f"{name}__end_k"))])
    summary = first_last.join(ends, keys + ["_blk"])
    start_cols = [c for name, _s, _a in spec_list for c in (f"{name}__y0", f"{name}__p0")]
    if initial is None:
        summary = summary.withColumns({c: F.lit(None).cast("double") for c in start_cols})
    else:
        summary = summary.join(initial.select(*keys, *[F.col(c).cast("double") for c in start_cols]),
                               keys, "left")

    fold_fields = list(key_fields) + [T.StructField("_blk", T.LongType())]
    for name, _src, _a in spec_list:
        fold_fields += [T.StructField(f"{name}__carry", T.DoubleType()),
                        T.StructField(f"{name}__delta", T.DoubleType())]
    carries = summary.groupBy(*keys).applyInPandas(
        _fold_blocks(spec_list, keys), T.StructType(fold_fields))

    finished = runs.join(carries, keys + ["_blk"])
    outputs = {}
    for name, _src, _a in spec_list:
        r, k = F.col(f"{name}__r"), F.col(f"{name}__k")
        carry, delta = F.col(f"{name}__carry"), F.col(f"{name}__delta")
        value = F.when(F.isnan(r) | r.isNull(), carry).otherwise(r + k * delta)
        outputs[name] = F.when(F.isnan(value), F.lit(None)).otherwise(value)
    finished = finished.select(*keys, pos_col, *[v.alias(n) for n, v in outputs.items()])
    return df.join(finished, keys + [pos_col])


def smooth_whole_series(df: DataFrame, keys: Sequence[str],
                        specs: Mapping[str, tuple[str, float]],
                        pos_col: str = POS) -> DataFrame:
    """:func:`exponential_smooth` for series short enough to be one block each."""
    spec_list = [(name, src, float(alpha)) for name, (src, alpha) in specs.items()]

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(pos_col)
        for name, src, alpha in spec_list:
            smooth = _ewm(rows.column(src).to_numpy(), alpha)
            rows = rows.append_column(name, pa.array(smooth, pa.float64(), from_pandas=True))
        return rows

    fields = [*df.schema.fields, *(T.StructField(name, T.DoubleType()) for name in specs)]
    return df.groupBy(*keys).applyInArrow(run, T.StructType(fields))
