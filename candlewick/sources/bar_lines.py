"""Ingest of vendor bar exports stored as a table of raw file lines.

Inputs are three tables:

* ``assets (asset, folder)``: the catalogue; an asset's bars are every CSV
  file below its folder;
* ``bar_files (path, folder, size_bytes, modified_at)``: the file listing;
* ``bar_lines (line_id, folder, path, line_no, text)``: every physical line,
  line 1 being the ``;``-separated header.

Columns are bound by header name per file (layouts differ between files), the
time key is ``timeClose`` when the header has it and ``timestamp`` otherwise,
and one bar is kept per ``(asset, ts)``: the line of the file whose path sorts
last, then the highest line number. Everything is a join or aggregation on
the line table; no file is ever read whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import clean_line, parse_decimal, parse_utc_millis, unquote

BAR_VALUES = ["open", "high", "low", "close", "volume", "marketCap", "circulatingSupply"]
TIME_FIELDS = {"timeOpen": "time_open", "timeHigh": "time_high", "timeLow": "time_low"}
KEY_PRIMARY = "timeClose"
KEY_FALLBACK = "timestamp"
#: Layouts of up to so many files (about 200 bytes each) are sent to all tasks, so that the lines need not be shuffled to meet them.
SENT_LAYOUTS = 500_000

STATUS_NOT_CATALOGUED = "not_catalogued"
STATUS_NOT_CSV = "not_csv"
STATUS_NO_TIME = "no_time_column"
STATUS_HEADER_ONLY = "header_only"
STATUS_READ = "read"


def _header_names(lines: DataFrame) -> DataFrame:
    """``(path, names)``: the cleaned, unquoted header fields of each file."""
    header = lines.filter(F.col("line_no") == 1).select(
        "path", F.split(clean_line("text"), ";", -1).alias("_raw"))
    return header.select("path", F.transform("_raw", lambda v: unquote(v)).alias("names"))


def file_layouts(assets: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per listed file: its asset, key column, whether it can be read and
    the 1-based position of every needed column in its header (0 = absent)."""
    plan = (files.select("path", "folder")
            .join(assets.select("asset", "folder"), "folder", "left")
            .join(_header_names(lines), "path", "left"))
    names = F.coalesce(F.col("names"), F.array().cast("array<string>"))

    def pos(col: str):
        return F.array_position(names, col).cast("int")

    has_close, has_stamp = pos(KEY_PRIMARY) > 0, pos(KEY_FALLBACK) > 0
    key_col = F.when(has_close, F.lit(KEY_PRIMARY)).when(has_stamp, F.lit(KEY_FALLBACK))
    readable = F.col("asset").isNotNull() & F.col("path").endswith(".csv") & key_col.isNotNull()
    fields = {f"_i_{c}": pos(c) for c in BAR_VALUES + list(TIME_FIELDS)}
    fields["_i_key"] = F.when(has_close, pos(KEY_PRIMARY)).otherwise(pos(KEY_FALLBACK))
    return plan.select(
        "path", "folder", "asset", key_col.alias("key_column"), readable.alias("readable"),
        ((pos("high") > 0) & (pos("low") > 0)).alias("has_high_low"),
        *[v.alias(k) for k, v in fields.items()],
    )


def file_plans(assets: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """:func:`file_layouts` with each file's status; only readable files keep their key column."""
    data_counts = (lines.filter(F.col("line_no") > 1)
                   .filter(clean_line("text") != "")
                   .groupBy("path").agg(F.count(F.lit(1)).alias("_data_lines")))
    status = (F.when(F.col("asset").isNull(), F.lit(STATUS_NOT_CATALOGUED))
              .when(~F.col("path").endswith(".csv"), F.lit(STATUS_NOT_CSV))
              .when(F.col("key_column").isNull(), F.lit(STATUS_NO_TIME))
              .when(F.coalesce(F.col("_data_lines"), F.lit(0)) == 0, F.lit(STATUS_HEADER_ONLY))
              .otherwise(F.lit(STATUS_READ)))
    return (file_layouts(assets, files, lines).join(data_counts, "path", "left")
            .withColumns({"status": status, "key_column": F.when(F.col("readable"), F.col("key_column"))}).drop("_data_lines"))


def parse_lines(assets: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every non-empty data line of every readable file as a typed row.

    Columns: path, line_no, asset, ts, time_open, time_high, time_low, the
    seven bar values and has_high_low. ``ts`` is NULL when the key does not
    parse; exact repeats are kept; nothing is merged across files.
    """
    layouts = file_layouts(assets, files, lines).filter("readable").drop("folder", "key_column", "readable")
    if files.count() <= SENT_LAYOUTS:
        layouts = F.broadcast(layouts)
    data = (lines.filter(F.col("line_no") > 1)
            .select("path", "line_no", clean_line("text").alias("_text"))
            .filter(F.col("_text") != ""))
    joined = data.join(layouts, "path")
    # Split once; every bound field below indexes the same array.
    split = joined.withColumn("_values", F.split(F.col("_text"), ";", -1)).drop("_text")

    def field(idx_col: str):
        idx = F.col(idx_col)
        return F.when(idx > 0, unquote(F.try_element_at(F.col("_values"), idx)))

    sources = {"_key": "_i_key", **{f"_{c}": f"_i_{c}" for c in list(TIME_FIELDS) + BAR_VALUES}}
    texts = split.select("path", "line_no", "asset", "has_high_low",
                         *[field(idx).alias(name) for name, idx in sources.items()])
    return texts.select(
        "path", F.col("line_no").cast("int").alias("line_no"), "asset",
        parse_utc_millis("_key").alias("ts"),
        *[parse_utc_millis(f"_{src}").alias(dst) for src, dst in TIME_FIELDS.items()],
        *[parse_decimal(f"_{c}").alias(c) for c in BAR_VALUES],
        F.col("has_high_low"),
    )


def rank_versions(parsed: DataFrame) -> DataFrame:
    """Keyed parsed lines with ``_rank`` = 1 for the winning line per
    ``(asset, ts)``: last path by code point, then highest line number."""
    keyed = parsed.filter(F.col("ts").isNotNull())
    w = Window.partitionBy("asset", "ts").orderBy(F.col("path").desc(), F.col("line_no").desc())
    return keyed.withColumn("_rank", F.row_number().over(w))


def winning_lines(parsed: DataFrame) -> DataFrame:
    """One row per ``(asset, ts)`` with the winning line's values and its
    ``src_path``/``src_line``."""
    return (rank_versions(parsed).filter(F.col("_rank") == 1)
            .select("asset", "ts", *BAR_VALUES,
                    F.col("path").alias("src_path"), F.col("line_no").alias("src_line")))


def ingest(assets: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """The bar table: one row per (asset, ts) with the seven bar values."""
    return winning_lines(parse_lines(assets, files, lines)).drop("src_path", "src_line")


def audit(assets: DataFrame, files: DataFrame, lines: DataFrame,
          winners: DataFrame | None = None) -> DataFrame:
    """Per listed file: status, key column and line counts.

    ``data_lines`` non-empty lines after the header, ``bad_key`` those whose
    key does not parse, ``kept`` the rest and ``superseded`` the kept lines
    that lose the per-(asset, ts) choice. Counts are 0 for unread files.
    """
    plans = file_plans(assets, files, lines)
    parsed = parse_lines(assets, files, lines)
    if winners is None:
        winners = winning_lines(parsed)
    per_file = parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("ts").isNull()).alias("bad_key"))
    won = winners.groupBy(F.col("src_path").alias("path")).agg(
        F.count(F.lit(1)).alias("_won"))
    counts = per_file.join(won, "path", "left")
    out = plans.join(counts, "path", "left")
    read = F.col("status") == STATUS_READ

    def zero_unless_read(c):
        return F.when(read, F.coalesce(c, F.lit(0))).otherwise(F.lit(0)).cast("long")

    kept = F.col("data_lines") - F.col("bad_key")
    return out.select(
        "path", "asset", "status",
        F.when(read, F.col("key_column")).alias("key_column"),
        zero_unless_read(F.col("data_lines")).alias("data_lines"),
        zero_unless_read(F.col("bad_key")).alias("bad_key"),
        zero_unless_read(kept).alias("kept"),
        zero_unless_read(kept - F.coalesce(F.col("_won"), F.lit(0))).alias("superseded"),
    )
