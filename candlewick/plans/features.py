"""Per-asset indicator jobs, each a function of ``(spark, data_folder)``.

Each single-indicator report computes only what it needs: positions, a halo
as wide as its look-back, and its own window expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import log_ratio
from candlewick.operators import indicators as ind
from candlewick.operators import series
from candlewick.operators.recursive import exponential_smooth, smoothing_alpha_for_span
from candlewick.operators.smoothing import centred_smooth
from candlewick.plans.ingest import bars_from_folder
from candlewick.session import fresh_dir, read_partitioned

KEYS = ["asset"]


def _windowed(bars: DataFrame, before: int, *stages: dict) -> DataFrame:
    numbered = series.number_rows(bars, KEYS, ["ts"])
    halo = series.with_halo(numbered, before=before)
    w = series.block_window(KEYS)
    for stage in stages:
        halo = halo.withColumns({k: (v(w) if callable(v) else v) for k, v in stage.items()})
    return series.core_rows(halo)


def log_returns(spark: SparkSession, folder: str) -> DataFrame:
    """ret1 / ret5: log return of the close over one and five bars."""
    c = F.col("close")
    out = _windowed(bars_from_folder(spark, folder), 5, {
        "ret1": lambda w: log_ratio(c, F.lag(c, 1).over(w)),
        "ret5": lambda w: log_ratio(c, F.lag(c, 5).over(w))})
    return out.select("asset", "ts", "ret1", "ret5")


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """vol10: ten-bar sample deviation of one-bar log returns (3 needed)."""
    c = F.col("close")
    out = _windowed(bars_from_folder(spark, folder), 10,
                    {"ret1": lambda w: log_ratio(c, F.lag(c, 1).over(w))},
                    {"vol10": lambda w: ind._rolling(F.stddev_samp, F.col("ret1"), w, 10, 3)})
    return out.select("asset", "ts", "vol10")


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """ma7 / ma21: trailing means of the close (3 and 5 values needed)."""
    c = F.col("close")
    out = _windowed(bars_from_folder(spark, folder), 20, {
        "ma7": lambda w: ind._rolling(F.avg, c, w, 7, 3),
        "ma21": lambda w: ind._rolling(F.avg, c, w, 21, 5)})
    return out.select("asset", "ts", "ma7", "ma21")


def high_low_range(spark: SparkSession, folder: str) -> DataFrame:
    """hlrng: (high - low) over the previous bar's close."""
    def hl(w):
        prev = F.lag("close", 1).over(w)
        return F.try_divide(F.col("high") - F.col("low"), F.when(prev != 0, prev))
    out = _windowed(bars_from_folder(spark, folder), 1, {"hlrng": hl})
    return out.select("asset", "ts", "hlrng")


def average_true_range(spark: SparkSession, folder: str) -> DataFrame:
    """tr and its simple 14-bar mean atr14 (5 values needed)."""
    def tr(w):
        prev = F.lag("close", 1).over(w)
        h, lo = F.col("high"), F.col("low")
        return F.greatest(h - lo, F.abs(h - prev), F.abs(lo - prev))
    out = _windowed(bars_from_folder(spark, folder), 14, {"tr": tr},
                    {"atr14": lambda w: ind._rolling(F.avg, F.col("tr"), w, 14, 5)})
    return out.select("asset", "ts", "tr", "atr14")


def volume_change(spark: SparkSession, folder: str) -> DataFrame:
    """volchg1: log ratio of volume to the previous bar's volume."""
    v = F.col("volume")
    out = _windowed(bars_from_folder(spark, folder), 1,
                    {"volchg1": lambda w: log_ratio(v, F.lag(v, 1).over(w))})
    return out.select("asset", "ts", "volchg1")


def on_balance_volume(spark: SparkSession, folder: str) -> DataFrame:
    """obv: running sum of volume signed by the close change."""
    def step(w):
        d = F.col("close") - F.lag("close", 1).over(w)
        return F.coalesce(F.signum(d), F.lit(0.0)) * F.coalesce(F.col("volume"), F.lit(0.0))
    stepped = _windowed(bars_from_folder(spark, folder), 1, {"_step": step})
    out = series.running_sum(stepped, KEYS, "_step", "obv")
    return out.select("asset", "ts", "obv")


def volume_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """vol_z: volume z-score over 20 bars (5 values needed)."""
    v = F.col("volume")

    def z(w):
        m = ind._rolling(F.avg, v, w, 20, 5)
        s = ind._rolling(F.stddev_samp, v, w, 20, 5)
        return (v - m) / (s + F.lit(ind.VOLUME_Z_EPSILON))
    out = _windowed(bars_from_folder(spark, folder), 19, {"vol_z": z})
    return out.select("asset", "ts", "vol_z")


def ema_macd(spark: SparkSession, folder: str) -> DataFrame:
    """ema12, ema26 of the close and macd = ema12 - ema26."""
    numbered = series.number_rows(bars_from_folder(spark, folder), KEYS, ["ts"])
    out = exponential_smooth(numbered, KEYS, {
        "ema12": ("close", smoothing_alpha_for_span(12)),
        "ema26": ("close", smoothing_alpha_for_span(26))})
    return out.select("asset", "ts", "ema12", "ema26",
                      (F.col("ema12") - F.col("ema26")).alias("macd"))


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    """rsi14 from exponentially smoothed gains and losses (a = 1/14)."""
    def delta(w):
        return F.col("close") - F.lag("close", 1).over(w)
    d = F.col("_d")
    moved = _windowed(bars_from_folder(spark, folder), 1, {"_d": delta}, {
        "_up": F.when(d.isNotNull(), F.greatest(d, F.lit(0.0))),
        "_down": F.when(d.isNotNull(), F.greatest(-d, F.lit(0.0)))})
    out = exponential_smooth(moved, KEYS, {"_u": ("_up", ind.RSI_ALPHA),
                                           "_dn": ("_down", ind.RSI_ALPHA)})
    value = F.lit(100.0) - F.lit(100.0) / (
        F.lit(1.0) + F.col("_u") / (F.col("_dn") + F.lit(ind.RSI_EPSILON)))
    return out.select("asset", "ts", value.alias("rsi14"))


def momentum(spark: SparkSession, folder: str) -> DataFrame:
    """mom10: close over the close ten bars back, minus one."""
    out = _windowed(bars_from_folder(spark, folder), 10, {
        "mom10": lambda w: ind._momentum(F.col("close"), F.lag("close", 10).over(w))})
    return out.select("asset", "ts", "mom10")


def smoothed_close(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """close_smooth: centred k-bar mean of the close, edges repeated."""
    bars = bars_from_folder(spark, folder).select("asset", "ts", "close")
    out = centred_smooth(bars, KEYS, ["ts"], "close", "close_smooth", k=k)
    return out.select("asset", "ts", "close_smooth")


def features_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table computed lazily from the raw lines."""
    return ind.asset_features(bars_from_folder(spark, folder))


def run_feature_job(spark: SparkSession, folder: str, out_dir: str, bars: DataFrame | None = None) -> str:
    """Write the feature table partitioned by asset; returns its path.

    ``bars`` takes the place of the folder's own bars, for instance daily ones.
    """
    path = f"{out_dir}/asset_features"
    (ind.asset_features(bars_from_folder(spark, folder) if bars is None else bars)
     .hint("rebalance", "asset").sortWithinPartitions("asset", "ts")
     .write.mode("overwrite").partitionBy("asset").parquet(path))
    return path


def asset_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature job into a fresh shared folder and return the table."""
    path = run_feature_job(spark, folder, fresh_dir(spark, "features"))
    return read_partitioned(spark, path, asset="string").select("asset", "ts", *ind.FEATURE_COLUMNS)
