"""Per-asset technical indicators on the asset's own row axis.

Every frame counts the asset's rows in ``ts`` order; gaps in time are never
filled. All bounded frames and lags run on position blocks with a halo (see
:mod:`candlewick.operators.series`), the running on-balance volume on block
offsets and the exponential indicators on the blocked scan of
:mod:`candlewick.operators.recursive`, so a single fast asset never lands in
one task. Series of ordinary length need no blocks: each is finished in one go.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import log_ratio
from candlewick.operators import series
from candlewick.operators.recursive import exponential_smooth, smooth_whole_series, smoothing_alpha_for_span

BASE_COLUMNS = ["open", "high", "low", "close", "volume", "marketCap", "circulatingSupply"]

# Indicator columns in feature-table order, and which base column each needs.
INDICATOR_COLUMNS = ["ret1", "ret5", "vol10", "ma7", "ma21", "atr14", "ema12", "ema26",
                     "macd", "rsi14", "mom10", "hlrng", "volchg1", "obv", "vol_z"]
NEEDS_HIGH_LOW = ["hlrng", "atr14"]
NEEDS_VOLUME = ["volchg1", "obv", "vol_z"]
NEEDS_CLOSE = ["ret1", "ret5", "vol10", "ma7", "ma21", "ema12", "ema26", "macd",
               "rsi14", "mom10"]

# Longest look-back of any bounded indicator, in rows (21-row mean of close).
MAX_LOOKBACK = 20
RSI_ALPHA = 1.0 / 14.0
VOLUME_Z_EPSILON = 1e-6
RSI_EPSILON = 1e-12


def _rolling(agg, x: Column, w, n: int, min_count: int) -> Column:
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(x).over(frame) >= min_count, agg(x).over(frame))


def _momentum(c: Column, earlier: Column) -> Column:
    ratio = F.try_divide(c, F.when(earlier != 0, earlier))
    return ratio - F.lit(1.0)


def bounded_indicators(w, close="close", high="high", low="low", volume="volume") -> dict:
    """Lag- and frame-based indicator expressions over window spec ``w``.

    Returns ordered column expressions; later ones may reference earlier ones,
    so apply them with successive ``withColumn`` calls or ``withColumns`` in
    dependency order.
    """
    c, h, lo, v = F.col(close), F.col(high), F.col(low), F.col(volume)
    prev = F.lag(c, 1).over(w)
    return {
        "ret1": log_ratio(c, prev),
        "ret5": log_ratio(c, F.lag(c, 5).over(w)),
        "ma7": _rolling(F.avg, c, w, 7, 3),
        "ma21": _rolling(F.avg, c, w, 21, 5),
        "hlrng": F.try_divide(h - lo, F.when(prev != 0, prev)),
        "tr": F.greatest(h - lo, F.abs(h - prev), F.abs(lo - prev)),
        "volchg1": log_ratio(v, F.lag(v, 1).over(w)),
        "mom10": _momentum(c, F.lag(c, 10).over(w)),
        "_vol_mean": _rolling(F.avg, v, w, 20, 5),
        "_vol_std": _rolling(F.stddev_samp, v, w, 20, 5),
        "_delta": c - prev,
    }


def _second_stage(w) -> dict:
    d = F.col("_delta")
    return {
        "vol10": _rolling(F.stddev_samp, F.col("ret1"), w, 10, 3),
        "atr14": _rolling(F.avg, F.col("tr"), w, 14, 5),
        "vol_z": (F.col("volume") - F.col("_vol_mean"))
                 / (F.col("_vol_std") + F.lit(VOLUME_Z_EPSILON)),
        "_obv_step": F.coalesce(F.signum(d), F.lit(0.0))
                     * F.coalesce(F.col("volume"), F.lit(0.0)),
        "_up": F.when(d.isNotNull(), F.greatest(d, F.lit(0.0))),
        "_down": F.when(d.isNotNull(), F.greatest(-d, F.lit(0.0))),
    }


SMOOTHERS = {"ema12": ("close", smoothing_alpha_for_span(12)),
             "ema26": ("close", smoothing_alpha_for_span(26)),
             "_up_s": ("_up", RSI_ALPHA),
             "_down_s": ("_down", RSI_ALPHA)}


def with_base_columns(bars: DataFrame) -> DataFrame:
    """Add any missing base column as all-NULL."""
    for col in BASE_COLUMNS:
        if col not in bars.columns:
            bars = bars.withColumn(col, F.lit(None).cast("double"))
    return bars


def indicators_from_positions(numbered: DataFrame, keys: Sequence[str],
                              block_rows: int = series.DEFAULT_BLOCK_ROWS,
                              state: DataFrame | None = None,
                              keep=None) -> DataFrame:
    """Indicators of rows that carry their series position ``pos``.

    ``state`` resumes a series from saved values (per key: ``obv0`` and the
    smoother starts of :func:`exponential_smooth`); ``keep`` is a filter that
    selects the rows to finish after the bounded windows (earlier rows then
    only serve as look-back).
    """
    keys = list(keys)
    halo = series.with_halo(numbered, before=MAX_LOOKBACK, block_rows=block_rows)
    w = series.block_window(keys)
    staged = halo.withColumns(bounded_indicators(w)).withColumns(_second_stage(w))
    core = series.core_rows(staged).drop("_vol_mean", "_vol_std")
    if keep is not None:
        core = core.filter(keep)
    with_obv = series.running_sum(core, keys, "_obv_step", "obv", block_rows=block_rows)
    if state is not None:
        with_obv = (with_obv.join(state.select(*keys, "obv0"), keys, "left")
                    .withColumn("obv", F.col("obv") + F.coalesce("obv0", F.lit(0.0)))
                    .drop("obv0"))
    return _finished(exponential_smooth(with_obv, keys, SMOOTHERS, block_rows=block_rows,
                                        initial=state))


def _finished(smoothed: DataFrame) -> DataFrame:
    """The indicators that follow from the smoothed columns, and the mask."""
    up, down = F.col("_up_s"), F.col("_down_s")
    rsi = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + up / (down + F.lit(RSI_EPSILON)))
    mask = F.coalesce(*[F.col(c) for c in BASE_COLUMNS]).isNotNull().cast("double")
    return (smoothed
            .withColumn("macd", F.col("ema12") - F.col("ema26"))
            .withColumn("rsi14", rsi)
            .withColumn("mask", mask)
            .drop("_obv_step", "_delta"))


def indicator_table(bars: DataFrame, keys: Sequence[str] = ("asset",), ts: str = "ts",
                    block_rows: int = series.DEFAULT_BLOCK_ROWS,
                    bucket_rows: int = series.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Bars plus ``pos``, ``tr`` and all fifteen indicators and the mask.

    ``bars`` must hold one row per ``(keys, ts)`` with the seven base columns
    (missing ones are treated as all-NULL).
    """
    keys, bars = list(keys), with_base_columns(bars)
    long = bars.groupBy(*keys).count().filter(F.col("count") > bucket_rows).select(*keys)
    if long.isEmpty():
        table = _whole_series_indicators(bars, keys, ts)
    else:  # at most one for every bucket of rows
        numbered = series.number_rows(bars.join(F.broadcast(long), keys, "left_semi"), keys, [ts],
                                      rows_per_bucket=bucket_rows)
        table = _whole_series_indicators(bars.join(F.broadcast(long), keys, "left_anti"), keys, ts).unionByName(
            indicators_from_positions(numbered, keys, block_rows=block_rows))
    return table.drop("_up", "_down", "_up_s", "_down_s")


def _whole_series_indicators(bars: DataFrame, keys: list[str], ts: str) -> DataFrame:
    """:func:`indicators_from_positions` for series that fit in a task: the rows are shuffled once."""
    w = Window.partitionBy(*keys).orderBy(ts)
    staged = (bars.dropna(subset=keys)
              .withColumn(series.POS, (F.row_number().over(w) - 1).cast("long"))
              .withColumns(bounded_indicators(w)).withColumns(_second_stage(w))
              .withColumn("obv", F.sum("_obv_step").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .drop("_vol_mean", "_vol_std", "_obv_step", "_delta"))
    return _finished(smooth_whole_series(staged, keys, SMOOTHERS))


FEATURE_COLUMNS = BASE_COLUMNS + INDICATOR_COLUMNS + ["mask"]


def asset_features(bars: DataFrame, **kwargs) -> DataFrame:
    """The feature table: bar columns, fifteen indicators and the mask."""
    table = indicator_table(bars, **kwargs)
    return table.select("asset", "ts", *FEATURE_COLUMNS)
