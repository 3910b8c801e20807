"""Ingest jobs and reports, each a function of ``(spark, data_folder)``.

``data_folder`` holds the ``assets``, ``bar_files`` and ``bar_lines`` tables
as ``{name}.parquet``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.rollup import daily_bars
from candlewick.session import fresh_dir, materialize, read_partitioned, read_table
from candlewick.sources import bar_lines, csv_folder, merge, quality

log = logging.getLogger(__name__)

BAR_TABLE_SCHEMA = ", ".join(["asset string", "ts timestamp", *[f"{c} double" for c in bar_lines.BAR_VALUES],
                              "src_path string", "src_line int"])


def load_sources(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The catalogue, the file listing and the line table, pruned to the
    columns ingest reads."""
    assets = read_table(spark, folder, "assets").select("asset", "folder")
    files = read_table(spark, folder, "bar_files").select("path", "folder", "modified_at")
    lines = read_table(spark, folder, "bar_lines").select("path", "line_no", "text")
    return assets, files, lines


def parse_bar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of every readable file, typed and bound by header."""
    return bar_lines.parse_lines(*load_sources(spark, folder))


def bars_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The de-duplicated bar table computed from the raw lines, written once
    to the shared folder so that every downstream step reads it back."""
    return materialize(bar_lines.ingest(*load_sources(spark, folder)), "bars")


def run_ingest_job(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Write the bar table and the file audit of a data folder; see :func:`write_bars`."""
    return write_bars(*load_sources(spark, folder), out_dir)


def write_bars(assets: DataFrame, files: DataFrame, lines: DataFrame, out_dir: str) -> dict:
    """Write the bar table (partitioned by asset) and the file audit.

    The bar table keeps each bar's source file and line (``src_path``,
    ``src_line``), as the streaming ingest does; the audit counts the lines
    each file won from the written table instead of ranking every line again.

    Returns the output paths, the number of dropped lines per file (in the
    audit table) and the catalogued assets without any readable file, which
    are reported rather than failing the job.
    """
    spark = assets.sparkSession
    parsed = bar_lines.parse_lines(assets, files, lines)
    winners = bar_lines.winning_lines(parsed)
    bars_path, audit_path = f"{out_dir}/bars", f"{out_dir}/file_audit"
    (winners.hint("rebalance", "asset").sortWithinPartitions("asset", "ts")
     .write.mode("overwrite").partitionBy("asset").parquet(bars_path))
    written = spark.read.schema(BAR_TABLE_SCHEMA).parquet(bars_path).select("src_path")
    audit = bar_lines.audit(assets, files, lines, winners=written)
    audit.write.mode("overwrite").parquet(audit_path)
    audit_written = spark.read.parquet(audit_path)
    missing = (assets.join(audit_written.filter(F.col("status") == bar_lines.STATUS_READ)
                           .select("asset").distinct(), "asset", "left_anti")
               .select("asset").orderBy("asset"))
    missing_assets = [r["asset"] for r in missing.collect()]
    if missing_assets:
        log.warning("catalogued assets without a readable file: %s", missing_assets)
    return {"bars": bars_path, "file_audit": audit_path, "missing_assets": missing_assets}


def ingest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job into a fresh shared folder and return the written
    bar table."""
    result = run_ingest_job(spark, folder, fresh_dir(spark, "ingest"))
    return read_bars(spark, result["bars"])


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """The bar table as :func:`run_ingest_job` stored it."""
    return read_partitioned(spark, path, asset="string").select("asset", "ts", *bar_lines.BAR_VALUES)


def ingest_csv_folder(spark: SparkSession, assets: DataFrame, root: str, out_dir: str) -> DataFrame:
    """Ingest the CSV exports below ``root`` and return the written bar table.

    ``assets (asset, folder)`` is the catalogue; ``src_path`` and ``src_line`` say
    which line of which file each bar comes from.
    """
    listing = materialize(csv_folder.list_csv_files(spark, assets, root), "csv-listing")
    lines = csv_folder.read_lines(spark, listing)
    written = write_bars(assets, listing.select("path", "folder", "modified_at"), lines, out_dir)
    return spark.read.schema(BAR_TABLE_SCHEMA).parquet(written["bars"]).select(
        "asset", "ts", *bar_lines.BAR_VALUES, "src_path", "src_line")


def roll_up_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Write one bar per asset and day, partitioned by asset, and return the table.

    Pass it to ``features.run_feature_job`` or ``panel.StudyPanel`` as ``bars`` to
    build indicators and panels on daily bars.
    """
    path = f"{fresh_dir(spark, 'daily')}/bars"
    (daily_bars(bars_from_folder(spark, folder)).hint("rebalance", "asset").sortWithinPartitions("asset", "ts")
     .write.partitionBy("asset").parquet(path))
    return read_partitioned(spark, path, asset="string").select("asset", "ts", *bar_lines.BAR_VALUES, "bars")


def file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed file: whether ingest reads it and its line counts."""
    return bar_lines.audit(*load_sources(spark, folder))


def catalogue_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogued asset: files found and read, bars kept, time range."""
    assets, files, lines = load_sources(spark, folder)
    parsed = bar_lines.parse_lines(assets, files, lines)
    winners = bar_lines.winning_lines(parsed)
    audit = bar_lines.audit(assets, files, lines, winners=winners)
    return quality.catalogue_coverage(assets, files, audit, winners)


def bar_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-asset data-quality profile of the cleaned bars."""
    return quality.bar_quality(bars_from_folder(spark, folder))


def empty_feature_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset, base columns missing in every bar and the indicators lost."""
    return quality.empty_columns(bars_from_folder(spark, folder))


def conflicting_bar_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Bars that appear with differing values in more than one kept line."""
    return quality.conflicting_versions(parse_bar_lines(spark, folder))


def merge_into_bars(spark: SparkSession, bars_path: str, new_lines: DataFrame) -> dict[str, int]:
    """Upsert parsed lines into the stored bar table, rewriting only assets that change.

    Returns how many bars were inserted and replaced; merging the same lines
    again gives 0 and 0.
    """
    stored = read_partitioned(spark, bars_path, asset="string")
    merged = materialize(merge.merge_candidates(stored, new_lines), "merged-bars")
    changed = merged.filter(F.col("change") != "kept")
    counts = {r["change"]: r["count"] for r in changed.groupBy("change").count().collect()}
    if counts:
        (merged.join(changed.select("asset").distinct(), "asset", "left_semi").select(*merge.MERGED_COLUMNS)
         .hint("rebalance", "asset").sortWithinPartitions("asset", "ts").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("asset").parquet(bars_path))
    return {"inserted": counts.get("inserted", 0), "replaced": counts.get("replaced", 0)}


def merge_revised_files(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Store the bars of the files up to ``cutoff`` and merge the later files into that table."""
    assets, files, lines = load_sources(spark, folder)
    old_files, new_files, _ = merge.split_files(files, cutoff)
    bars_path = f"{fresh_dir(spark, 'merge')}/bars"
    (bar_lines.winning_lines(bar_lines.parse_lines(assets, old_files, lines)).select(*merge.MERGED_COLUMNS)
     .hint("rebalance", "asset").sortWithinPartitions("asset", "ts").write.partitionBy("asset").parquet(bars_path))
    counts = merge_into_bars(spark, bars_path, bar_lines.parse_lines(assets, new_files, lines))
    log.info("merged revised files: %s", counts)
    return read_partitioned(spark, bars_path, asset="string").select(*merge.MERGED_COLUMNS)
