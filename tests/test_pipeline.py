"""Panel and sample jobs on a small hand-made data folder.

The folder holds made-up daily bars of three assets (one with missing days)
written as export lines, and two studies: a chronological one and a
random-split one.
"""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from candlewick.plans import ingest, panel, samples, study
from candlewick.session import fresh_dir

HEADER = ("timeOpen;timeClose;timeHigh;timeLow;name;open;high;low;close;volume;marketCap;"
          "circulatingSupply;timestamp")
START = dt.date(2020, 1, 1)
DAYS = 240
WINDOW = 8


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(3)
    root = tmp_path_factory.mktemp("bars")
    lines, files = [], []
    for asset in ("AAA", "BBB", "CCC"):
        path = f"{asset}_dir/{asset}.csv"
        files.append((path, f"{asset}_dir", 1000, dt.datetime(2021, 1, 1)))
        rows, price = [], 100.0
        for i in range(DAYS):
            price *= math.exp(rng.gauss(0, 0.02))
            if asset == "CCC" and i % 4 == 1:
                continue
            d = (START + dt.timedelta(days=i)).isoformat()
            rows.append(f'"{d}T00:00:00.000Z";"{d}T23:59:59.999Z";"{d}T10:00:00.000Z";'
                        f'"{d}T02:00:00.000Z";"x";{price};{price * 1.01};{price * 0.99};'
                        f'{price};{rng.randint(1, 1000)};1;1;"{d}T23:59:59.999Z"')
        for n, text in enumerate([HEADER] + rows[::-1]):
            lines.append((len(lines), f"{asset}_dir", path, n + 1, text))
    spark.createDataFrame([("AAA", "AAA_dir"), ("BBB", "BBB_dir"), ("CCC", "CCC_dir")],
                          "asset string, folder string").write.parquet(str(root / "assets.parquet"))
    spark.createDataFrame(files, "path string, folder string, size_bytes long, "
                                 "modified_at timestamp").write.parquet(str(root / "bar_files.parquet"))
    spark.createDataFrame(lines, "line_id long, folder string, path string, line_no int, "
                                 "text string").write.parquet(str(root / "bar_lines.parquet"))
    d = dt.date
    studies = [
        (1, "AAA", ["AAA", "CCC"], WINDOW, 0.003, "drop", False, 0.7, 0.15, 0.15,
         d(2020, 1, 1), d(2020, 5, 31), d(2020, 6, 1), d(2020, 6, 30), d(2020, 7, 1), None, 1337),
        (2, "BBB", ["BBB", "AAA", "CCC"], WINDOW, 0.0, "keep", True, 0.6, 0.2, 0.3,
         d(2020, 1, 1), d(2020, 5, 31), d(2020, 6, 1), d(2020, 6, 30), d(2020, 7, 1), None, 7),
    ]
    spark.createDataFrame(studies, "study_id long, target string, members array<string>, "
                          "window int, margin_tau double, neutral_policy string, "
                          "sample_mode boolean, train_ratio double, val_ratio double, "
                          "test_ratio double, train_start date, train_end date, val_start date, "
                          "val_end date, test_start date, test_end date, seed long"
                          ).write.parquet(str(root / "studies.parquet"))
    return str(root)


def test_panel_axis_counts_every_member_time(spark, folder):
    axis = panel.align_panel(spark, folder)
    per = {r["study_id"]: r["n"] for r in axis.groupBy("study_id").agg(F.count("*").alias("n")).collect()}
    assert per == {1: DAYS, 2: DAYS}


def test_chronological_splits_and_windows(spark, folder):
    b = samples.SampleBuilder(spark, folder)
    splits = {r["split"]: r["n"] for r in b.time_rows.groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert set(splits) == {"train", "val", "test"}
    win = b.sliding.collect()
    assert win and all(len(r["x"]) == WINDOW for r in win)
    per_split = {}
    for r in win:
        per_split[r["split"]] = per_split.get(r["split"], 0) + 1
    labelled = {r["split"]: r["n"] for r in b.time_rows.filter(F.col("y_up").isNotNull())
                .groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert all(per_split[s] <= labelled[s] for s in per_split)
    weights = {r["y"]: r for r in b.class_weights().collect()}
    n = weights[0]["count"] + weights[1]["count"]
    assert n == per_split["train"]
    assert math.isclose(weights[1]["weight"], n / (2 * max(weights[1]["count"], 1)))
    draws = samples.balanced_resample(spark, folder).collect()
    assert len(draws) == n and {r["draw"] for r in draws} == set(range(n))
    ends = {r["ts"] for r in win if r["split"] == "train"}
    assert all(r["ts"] in ends for r in draws)


def test_random_split_sizes_and_neutral_rows(spark, folder):
    b = samples.SampleBuilder(spark, folder)
    split = b.random_ends.filter("study_id = 2").collect()
    n = len(split)
    counts = {s: sum(1 for r in split if r["split"] == s) for s in ("train", "val", "test")}
    assert counts["train"] == math.floor(n * (0.6 / 1.1))
    assert counts["val"] == math.floor(n * (0.2 / 1.1))
    again = samples.SampleBuilder(spark, folder).random_ends.filter("study_id = 2").collect()
    assert {(r["ts"], r["split"]) for r in again} == {(r["ts"], r["split"]) for r in split}


def test_later_stages_need_no_raw_lines(spark, folder, tmp_path):
    paths = {stage: str(tmp_path / stage) for stage in study.STAGES}
    ingest.run_ingest_job(spark, folder, paths["ingest"])
    settings = str(tmp_path / "settings")  # the studies alone
    spark.read.parquet(f"{folder}/studies.parquet").write.parquet(f"{settings}/studies.parquet")
    study._panel_stage(spark, settings, paths)
    study._sample_stage(spark, settings, paths)
    columns = ["study_id", "ts", "split", "x", "y", "ret"]
    stored = study._windows(spark, paths).select(columns)
    b = samples.SampleBuilder(spark, folder)
    direct = b.indexed.select(columns).unionByName(b.sliding.select(columns))
    rows = {(r["study_id"], r["ts"], r["split"]): r for r in stored.collect()}
    assert rows == {(r["study_id"], r["ts"], r["split"]): r for r in direct.collect()}
    assert {r["study_id"] for r in rows.values()} == {1, 2}

    # A window is the scaled rows up to its end, whichever split they are in.
    scaled = {r["pos"]: r["x"] for r in b.scaled.filter("study_id = 2").collect()}
    for end in b.random_ends.filter("study_id = 2").collect():
        window = rows[2, end["ts"], end["split"]]
        assert window["x"] == [scaled[p] for p in range(end["pos"] - WINDOW + 1, end["pos"] + 1)]
        assert window["y"] == end["y_up"] and window["ret"] == end["logret_next"]

    # Models are fitted on blocks that hold the same windows, but a scaled row only once for each of the three splits.
    blocks = spark.read.parquet(f"{paths['samples']}/blocks")
    held = blocks.selectExpr("sum(n)", "sum(length(x) / (width * item))").first()
    assert held[0] == len(rows) and held[1] <= 3 * b.scaled.count()


def test_short_and_empty_splits_are_told(spark, folder):
    base = samples.SampleBuilder(spark, folder)
    ready = {name: getattr(base, name) for name in ("panel_rows", "names", "axis_rows")}
    short = base.studies.withColumn("val_start", F.lit("2020-06-26").cast("date")).withColumn("val_ratio", F.when(F.col("study_id") == 2, 0.0).otherwise(0.1))
    b = samples.SampleBuilder(spark, folder, studies=short, **ready)
    assert [(r["study_id"], r["split"]) for r in b.short_splits().collect()] == [(1, "val")]
    written = samples.write_samples(b, fresh_dir(spark, "samples"))
    assert written["failed_studies"] == [2]
