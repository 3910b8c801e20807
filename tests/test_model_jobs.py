"""Model comparison, member ablation, backtest and forecast on made-up bars.

The target TT moves the way that AA moved one bar before; AA_B is noise.
"""

import datetime as dt
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.operators.indicators import FEATURE_COLUMNS
from candlewick.operators.panel import without_features
from candlewick.plans import backtest, comparison, saved_models
from candlewick.plans.samples import SampleBuilder
from candlewick.session import fresh_dir

BARS, WINDOW = 200, 3
DAY = [dt.datetime(2018, 1, 5, 23, 59, 59) + dt.timedelta(days=8 * k) for k in range(BARS)]
BAR_SCHEMA = "asset string, ts timestamp, open double, high double, low double, close double, volume double, marketCap double, circulatingSupply double"


def bar_table(spark, change_from=None):
    rng, rows = random.Random(1), []
    moves = {name: [rng.choice((-1, 1)) * (0.02 + 0.01 * rng.random()) for _ in DAY] for name in ("AA", "AA_B")}
    moves["TT"] = [0.01] + [0.8 * moves["AA"][k - 1] for k in range(1, BARS)]
    if change_from:
        moves["TT"] = [m if d < change_from else -3 * m for m, d in zip(moves["TT"], DAY)]
    for name, own in moves.items():
        price = 50.0
        for day, move in zip(DAY, own):
            price *= math.exp(move)
            rows.append((name, day, price, price * 1.01, price * 0.99, price, 100.0 + 10 * abs(move), 1.0, None))
    return spark.createDataFrame(rows, BAR_SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root, d = str(tmp_path_factory.mktemp("models")), dt.date
    study = (4, "TT", ["TT", "AA", "AA_B"], WINDOW, 0.0, "keep", True, 0.6, 0.3, 0.1, d(2018, 1, 1), d(2019, 12, 31), d(2020, 1, 1), d(2020, 12, 31), d(2021, 1, 1), None, 7)
    spark.createDataFrame([study], "study_id long, target string, members array<string>, window int, margin_tau double, neutral_policy string, "
                          "sample_mode boolean, train_ratio double, val_ratio double, test_ratio double, train_start date, train_end date, "
                          "val_start date, val_end date, test_start date, test_end date, seed long").write.parquet(f"{root}/studies.parquet")
    spark.createDataFrame([(1, 4, "bce", 0.5, 2.0, 0.0, False), (2, 4, "focal", 0.4, 2.0, 0.0, True)],
                          "run_id long, study_id long, loss_kind string, focal_alpha double, focal_gamma double, smoothing double, use_pos_weight boolean"
                          ).write.parquet(f"{root}/runs.parquet")
    return root


@pytest.fixture(scope="module")
def builder(spark, folder):
    return SampleBuilder(spark, folder, bars=bar_table(spark))


def test_the_model_that_finds_the_signal_is_chosen(spark, builder):
    paths = comparison.write_comparison(builder, fresh_dir(spark, "comparison"))
    got = {(r["run_id"], r["model"]): r for r in spark.read.parquet(paths["comparison"]).collect()}
    assert len(got) == 6
    for run in (1, 2):
        constant, linear = got[run, "constant"], got[run, "linear"]
        assert constant["val_auc"] == 0.5 and linear["val_auc"] > 0.9
        assert linear["train_loss"] < constant["train_loss"] and linear["val_loss"] < constant["val_loss"]
        own = {model: r for (i, model), r in got.items() if i == run}
        assert [m for m, r in own.items() if r["chosen"]] == [min(own, key=lambda m: (own[m]["val_loss"], m))]
        assert (linear["n_train"], linear["n_val"]) == (builder.indexed.filter("split = 'train'").count(), builder.indexed.filter("split = 'val'").count())
    scored = comparison.score_with_chosen(builder.indexed, spark.read.parquet(paths["chosen"]))
    assert scored.count() == 2 * builder.indexed.count()
    assert scored.filter((F.col("logit") > 0) == (F.col("y") == 1)).count() > 0.85 * scored.count()


def test_only_the_leading_member_is_missed(builder):
    got = {r["left_out"]: r for r in comparison.measure_left_out(builder).collect()}
    names = [r["feature"] for r in builder.names.collect()]
    own = lambda m: {f"{m}_{c}" for c in FEATURE_COLUMNS} | {f"TT_{m}_corr30", f"TT_{m}_corr90"}
    assert {m: r["features"] for m, r in got.items()} == {
        "": len(names), **{m: len([n for n in names if n not in own(m)]) for m in ("AA", "AA_B")}}
    assert got[""]["delta"] == 0 and got["AA"]["delta"] > 0.1 > abs(got["AA_B"]["delta"])
    assert len({(r["n_train"], r["n_val"]) for r in got.values()}) == 1


def test_features_can_be_left_out_by_name(builder):
    names = {r["feature"]: r["idx"] for r in builder.names.collect()}
    left = {r["feature"]: r["idx"] for r in without_features(builder.names, ["TT_open", "AA_ret1"]).collect()}
    assert left == {name: k for k, name in enumerate(sorted(set(names) - {"TT_open", "AA_ret1"}, key=names.get))}


def test_later_bars_never_change_an_earlier_year(spark, folder, builder):
    read = lambda b: {r["test_year"]: r for r in spark.read.parquet(backtest.write_backtest(b, fresh_dir(spark, "backtest"))["report"]).collect()}
    got = read(builder)
    ends = [(r["ts"].year, r["y_up"]) for r in builder.ends.collect()]
    assert set(got) == {year for year, _ in ends}
    for year, row in got.items():
        own = [up for y, up in ends if y == year]
        assert (row["n_test"], row["pos_rate"]) == (len(own), pytest.approx(np.mean(own)))
        assert (row["n_val"], row["n_train"]) == (sum(y == year - 1 for y, _ in ends), sum(y < year - 1 for y, _ in ends))
        assert (row["acc"] is None) == (year < 2020)
    assert got[2021]["acc"] > 0.85 and got[2021]["pnl_mean"] > 0
    first_after = min(d for d in DAY if d.year == 2021)
    changed = read(SampleBuilder(spark, folder, bars=bar_table(spark, first_after + dt.timedelta(days=1))))
    assert changed[2021] != got[2021]
    for year in (2018, 2019, 2020):
        assert list(changed[year]) == pytest.approx(list(got[year]), nan_ok=True)


def test_windows_are_scored_with_a_model_from_a_file(spark, builder, tmp_path):
    newest_value = lambda position: lambda x: x[:, -1, int(position)]  # a made-up model
    # The file reads two features and one that the panel does not have.
    content = json.dumps({"features": ["AA_ret1", "missing", "TT_close"], "center": [0.01, 0.0, None], "scale": [0.5, 1.0, 1.0], "network": "0"})
    (tmp_path / "study_id=4").mkdir()
    (tmp_path / "study_id=4" / "model.json").write_text(content)
    path = saved_models.write_scores(builder, str(tmp_path), newest_value, fresh_dir(spark, "scores"))
    got = {r["ts"]: r for r in spark.read.parquet(path).collect()}
    ends = builder.ends.collect()
    assert len(got) == len(ends) > 190
    for end in ends:
        row, value = got[end["ts"]], end["features"].get("AA_ret1")
        assert row["logit"] == (0 if value is None else (value - 0.01) / 0.5)
        assert (row["y"], row["ret"]) == (end["y_up"], end["logret_next"])
