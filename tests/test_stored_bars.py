"""Stored bar tables: symbols keep their type, merges report counts, replayed batches lose nothing."""

import datetime as dt
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from candlewick.operators import metrics
from candlewick.plans import ingest
from candlewick.sources import bar_lines

HEADER = "timestamp;open;high;low;close;volume"


def _line(day, close):
    return f'"2024-01-{day:02d}T23:59:59.999Z";{close};{close};{close};{close};5'


@pytest.fixture
def exports(spark):
    """Made-up exports of one asset with a numeric symbol: a file and its revision."""
    files = {"Num/a.csv": [HEADER, _line(2, 11), _line(1, 10)], "Num/b_rev.csv": [HEADER, _line(3, 13), _line(2, 12)]}
    lines = [(10 * k + n, "Num", path, n, text) for k, (path, rows) in enumerate(files.items()) for n, text in enumerate(rows, 1)]
    listing = [(path, "Num", 1, dt.datetime(2024, 2, 1 + k)) for k, path in enumerate(files)]
    return (spark.createDataFrame([("000001", "Num")], "asset string, folder string"),
            spark.createDataFrame(listing, "path string, folder string, size_bytes long, modified_at timestamp"),
            spark.createDataFrame(lines, "line_id long, folder string, path string, line_no int, text string"))


@pytest.fixture
def folder(exports):
    path = tempfile.mkdtemp(prefix="exports-")
    for name, table in zip(("assets", "bar_files", "bar_lines"), exports):
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def test_numeric_symbols_stay_text(spark, folder):
    bars = ingest.ingest_bars(spark, folder)
    assert bars.schema["asset"].dataType.simpleString() == "string"
    assert [(r["asset"], r["close"]) for r in bars.orderBy("ts").collect()] == [("000001", 10), ("000001", 12), ("000001", 13)]


def test_merge_updates_the_stored_table_once(spark, folder, exports):
    assets, files, lines = exports
    path = f"{tempfile.mkdtemp(prefix='bars-')}/bars"
    old = bar_lines.winning_lines(bar_lines.parse_lines(assets, files.filter("path = 'Num/a.csv'"), lines))
    old.select(*ingest.merge.MERGED_COLUMNS).write.partitionBy("asset").parquet(path)
    new = bar_lines.parse_lines(assets, files.filter("path <> 'Num/a.csv'"), lines)
    assert ingest.merge_into_bars(spark, path, new) == {"inserted": 1, "replaced": 1}
    assert ingest.merge_into_bars(spark, path, new) == {"inserted": 0, "replaced": 0}
    merged = ingest.merge_revised_files(spark, folder)
    assert merged.drop("src_path", "src_line").exceptAll(ingest.ingest_bars(spark, folder)).count() == 0
    assert merged.count() == 3


def test_approximate_auc_of_tiny_probabilities(spark):
    made = spark.range(4000).select(F.lit(1).alias("g"), (F.rand(1) < 0.3).cast("int").alias("y"), F.randn(2).alias("e"))
    made = made.withColumn("prob", 1 / (1 + F.exp(14 - F.col("e") - 0.8 * F.col("y"))))
    rows = spark.createDataFrame(made.toPandas())  # drawn once for both
    exact, approx = (f(rows, ["g"]).first()["auc"] for f in (metrics.roc_auc, metrics.approx_roc_auc))
    assert 0.6 < exact < 0.8 and abs(exact - approx) < 0.005


def _many_files(spark):
    """Made-up exports: forty files of one asset, each with bars of its own days."""
    paths = [f"Num/{k:02d}.csv" for k in range(40)]
    lines = [(path, n, text) for k, path in enumerate(paths) for n, text in enumerate([HEADER, _line(1 + k % 28, k), _line(1 + (k + 9) % 28, k)], 1)]
    return (spark.createDataFrame([("N", "Num")], "asset string, folder string"),
            spark.createDataFrame([(path, "Num", dt.datetime(2024, 2, 1, k)) for k, path in enumerate(paths[:24])]
                                  + [(path, "Num", dt.datetime(2024, 3, 1)) for path in paths[24:]], "path string, folder string, modified_at timestamp"),
            spark.createDataFrame(lines, "path string, line_no int, text string"))


def test_an_asset_is_stored_in_one_file(spark, tmp_path):
    for name, table in zip(("assets", "bar_files", "bar_lines"), _many_files(spark)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merged = ingest.merge_revised_files(spark, str(tmp_path))
        assert merged.count() == 28 and len(merged.inputFiles()) == 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
