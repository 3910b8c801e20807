"""Data-quality reports over the parsed lines and the bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators import series
from candlewick.sources.bar_lines import BAR_VALUES, STATUS_READ

# Indicators that disappear when a base column is empty, in feature order.
DERIVED_FROM = {
    "high": ["hlrng", "atr14"],
    "low": ["hlrng", "atr14"],
    "volume": ["volchg1", "obv", "vol_z"],
    "close": ["ret1", "ret5", "vol10", "ma7", "ma21", "ema12", "ema26", "macd", "rsi14",
              "mom10"],
}


def catalogue_coverage(assets: DataFrame, files: DataFrame, file_audit: DataFrame,
                       bars: DataFrame) -> DataFrame:
    """Per catalogued asset: CSV files on disk, files read, bars kept, the
    bar time range and a status (no_files, no_valid_files, no_bars, ok)."""
    csv = (files.filter(F.col("path").endswith(".csv"))
           .groupBy("folder").agg(F.count(F.lit(1)).alias("csv_files")))
    read = (file_audit.filter(F.col("status") == STATUS_READ)
            .groupBy("asset").agg(F.count(F.lit(1)).alias("read_files")))
    kept = bars.groupBy("asset").agg(F.count(F.lit(1)).alias("bars"),
                                     F.min("ts").alias("first_ts"),
                                     F.max("ts").alias("last_ts"))
    out = (assets.select("asset", "folder")
           .join(csv, "folder", "left").join(read, "asset", "left").join(kept, "asset", "left"))
    zero = F.lit(0).cast("long")
    csv_n = F.coalesce(F.col("csv_files"), zero)
    read_n = F.coalesce(F.col("read_files"), zero)
    bars_n = F.coalesce(F.col("bars"), zero)
    status = (F.when(csv_n == 0, F.lit("no_files"))
              .when(read_n == 0, F.lit("no_valid_files"))
              .when(bars_n == 0, F.lit("no_bars"))
              .otherwise(F.lit("ok")))
    return out.select("asset", "folder", csv_n.alias("csv_files"), read_n.alias("read_files"),
                      bars_n.alias("bars"), "first_ts", "last_ts", status.alias("status"))


def bar_quality(bars: DataFrame,
                bucket_rows: int = series.DEFAULT_BUCKET_ROWS,
                block_rows: int = series.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per asset: null, zero-volume and price-sanity counts plus the largest
    and the lower-median gap (seconds) between consecutive bars."""
    c = {k: F.col(k) for k in BAR_VALUES}
    prices = ["open", "high", "low", "close"]
    counts = bars.groupBy("asset").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(c["close"].isNull()).alias("null_close"),
        F.count_if(c["volume"].isNull()).alias("null_volume"),
        F.count_if(c["high"].isNull() | c["low"].isNull()).alias("null_high_low"),
        F.count_if(c["volume"] == 0).alias("zero_volume"),
        F.count_if(F.greatest(*[F.coalesce((c[p] <= 0).cast("int"), F.lit(0))
                                for p in prices]) == 1).alias("nonpositive_price"),
        F.count_if(c["high"] < c["low"]).alias("high_below_low"),
    )
    numbered = series.number_rows(bars.select("asset", "ts"), ["asset"], ["ts"],
                                  rows_per_bucket=bucket_rows)
    halo = series.with_halo(numbered, before=1, block_rows=block_rows)
    w = series.block_window(["asset"])
    gap = F.floor((F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w))) / 1_000_000)
    gaps = (series.core_rows(halo.withColumn("gap", gap.cast("long")))
            .filter(F.col("gap").isNotNull()).select("asset", "gap"))
    ranked = series.number_rows(gaps, ["asset"], ["gap"], pos_col="_rank",
                                rows_per_bucket=bucket_rows)
    n_gaps = gaps.groupBy("asset").agg(F.count(F.lit(1)).alias("_m"), F.max("gap").alias("_max"))
    median = (ranked.join(n_gaps, "asset")
              .filter(F.col("_rank") == F.floor((F.col("_m") - 1) / 2))
              .select("asset", F.col("gap").alias("median_gap_seconds"),
                      F.col("_max").alias("max_gap_seconds")))
    return counts.join(median, "asset", "left").select(
        "asset", "bars", "null_close", "null_volume", "null_high_low", "zero_volume",
        "nonpositive_price", "high_below_low",
        F.col("max_gap_seconds").cast("long"), F.col("median_gap_seconds").cast("long"))


def empty_columns(bars: DataFrame) -> DataFrame:
    """Per asset, each base column that is NULL in every bar, with the
    indicators that can then not be computed (in feature order)."""
    counts = bars.groupBy("asset").agg(*[F.count(c).alias(c) for c in BAR_VALUES])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), (F.col(c) == 0).alias("empty"),
                 F.array(*[F.lit(d) for d in DERIVED_FROM.get(c, [])])
                 .cast("array<string>").alias("derived_dropped"))
        for c in BAR_VALUES])
    return (counts.select("asset", F.explode(entries).alias("e"))
            .filter("e.empty")
            .select("asset", F.col("e.column").alias("column"),
                    F.col("e.derived_dropped").alias("derived_dropped")))


def conflicting_versions(parsed: DataFrame) -> DataFrame:
    """Bars whose kept lines disagree: one row per (asset, ts) with at least
    two distinct value tuples, the winning line and the close range."""
    keyed = parsed.filter(F.col("ts").isNotNull())
    version = F.struct(*[F.col(c) for c in BAR_VALUES])
    per_version = keyed.groupBy("asset", "ts", version.alias("v")).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.max(F.struct("path", "line_no")).alias("_best"),
        F.min("close").alias("_cmin"), F.max("close").alias("_cmax"),
        F.collect_set("path").alias("_paths"))
    out = per_version.groupBy("asset", "ts").agg(
        F.sum("_lines").alias("lines"),
        F.count(F.lit(1)).alias("versions"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_paths")))).alias("files"),
        F.max("_best").alias("_win"),
        F.min("_cmin").alias("close_min"), F.max("_cmax").alias("close_max"))
    return out.filter(F.col("versions") >= 2).select(
        "asset", "ts", F.col("lines").cast("long"), F.col("versions").cast("long"),
        F.col("files").cast("long"), F.col("_win.path").alias("win_path"),
        F.col("_win.line_no").alias("win_line"), "close_min", "close_max")
