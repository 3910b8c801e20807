"""Decision-threshold search over a fixed candidate grid.

A row with probability ``p`` is class 1 for exactly the candidates
``i <= j(p)``, where ``j(p)`` is the last candidate at or below ``p``. So every
count, and for the trading metric every sum of profits, is a piecewise-
constant function of the candidate index. Each row emits the boundaries of
its pieces as +/- events, the events are summed per candidate and a prefix sum
over the (91) candidates gives every candidate's totals. No row is repeated
per candidate.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators import series
from candlewick.operators.metrics import SHARPE_MIN_STD, rates_from_counts
from candlewick.session import materialize

log = logging.getLogger(__name__)

# Candidate thresholds: 91 points from 0.05 to 0.95, thr_i = 0.05 + i * (0.9 / 90).
GRID_START = 0.05
GRID_STEP = 0.9 / 90
GRID_SIZE = 91
FALLBACK_THRESHOLD = 0.5

METRICS = {"accuracy": "accuracy", "balanced_accuracy": "balanced_accuracy",
           "balanced": "balanced_accuracy", "f1": "f1", "sharpe": "sharpe"}


def candidate(i: Column) -> Column:
    """Threshold of candidate ``i``."""
    return F.lit(GRID_START) + i.cast("double") * F.lit(GRID_STEP)


def last_candidate_at_or_below(p: Column) -> Column:
    """Largest ``i`` with ``thr_i <= p`` (``-1`` below the grid, at most 90)."""
    guess = F.floor((p - F.lit(GRID_START)) / F.lit(GRID_STEP)).cast("int")
    guess = F.least(F.greatest(guess, F.lit(-1)), F.lit(GRID_SIZE - 1))
    up = F.when((guess + 1 <= GRID_SIZE - 1) & (candidate(guess + 1) <= p), guess + 1)
    down = F.when((guess >= 0) & (candidate(guess) > p), guess - 1)
    return F.coalesce(up, down, guess)


def _grid(keys_df: DataFrame) -> DataFrame:
    """Every group with every candidate index."""
    return keys_df.select("*", F.explode(F.sequence(F.lit(0), F.lit(GRID_SIZE - 1))).alias("i"))


def _events(parts: list[tuple[Column, Column, dict[str, Column]]]) -> Column:
    """Array of ``(i, values...)`` events: +values at a piece's start index,
    -values at its end index (exclusive). Every event carries every field."""
    fields = sorted({k for _s, _e, vals in parts for k in vals})
    zero = F.lit(0.0)
    out = []
    for start, end, vals in parts:
        plus = F.struct(start.cast("int").alias("i"),
                        *[vals.get(k, zero).cast("double").alias(k) for k in fields])
        minus = F.struct(end.cast("int").alias("i"),
                         *[(-vals.get(k, zero)).cast("double").alias(k) for k in fields])
        out.append(F.when(start < end, plus))
        out.append(F.when(start < end, minus))
    return F.filter(F.array(*out), lambda e: e.isNotNull())


def _prefix(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    return df.select(*keys, "i", *[F.sum(F.coalesce(F.col(c), F.lit(0.0))).over(w).alias(c)
                                   for c in cols])


def count_sweep(rows: DataFrame, keys: Sequence[str], prob: str = "prob",
                y: str = "y") -> DataFrame:
    """tp, fp, fn, tn and the rates for every candidate of every group."""
    keys = list(keys)
    rows = rows.withColumn("_j", last_candidate_at_or_below(F.col(prob)))
    j = F.col("_j")
    yv = F.col(y).cast("double")
    top = F.lit(GRID_SIZE)
    events = rows.select(*keys, F.explode(_events([
        (F.lit(0), j + 1, {"tp": yv, "fp": 1 - yv}),
        (j + 1, top, {"fn": yv, "tn": 1 - yv}),
    ])).alias("e"))
    summed = events.groupBy(*keys, F.col("e.i").alias("i")).agg(
        *[F.sum(f"e.{c}").alias(c) for c in ("tp", "fp", "fn", "tn")])
    full = _grid(rows.select(*keys).distinct()).join(
        summed, keys + ["i"], "left")
    return _prefix(full, keys, ["tp", "fp", "fn", "tn"]).withColumns(rates_from_counts())


def sharpe_sweep(rows: DataFrame, keys: Sequence[str], order: Sequence[str], cost: str = "cost",
                 prob: str = "prob", ret: str = "ret",
                 block_rows: int = series.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Mean, population deviation and Sharpe of the long-short profit for
    every candidate, rows in ``order`` (NULL returns left out). A group without
    any return gets NULLs."""
    keys = list(keys)
    valid = rows.filter(F.col(ret).isNotNull() & F.col(prob).isNotNull()).withColumn(
        "_j", last_candidate_at_or_below(F.col(prob)))
    summed = profit_steps(valid, keys, order, F.lit(GRID_SIZE), cost, ret, block_rows)
    counts = valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    full = _grid(rows.select(*keys).distinct()).join(summed, keys + ["i"], "left")
    sums = _prefix(full, keys, ["s1", "s2"]).join(counts, keys, "left")
    return sums.select(*keys, "i", "n", *profit_rates())


def profit_rates() -> list[Column]:
    """Mean, population deviation and Sharpe from ``n``, the sum ``s1`` of
    profits and the sum ``s2`` of their squares."""
    mean = F.col("s1") / F.col("n")
    std = F.sqrt(F.greatest(F.col("s2") / F.col("n") - mean * mean, F.lit(0.0)))
    return [mean.alias("mean"), std.alias("std"), F.when(std > SHARPE_MIN_STD, mean / std).alias("sharpe")]


def profit_steps(valid: DataFrame, keys: list[str], order: Sequence[str], top: Column, cost: str = "cost",
                 ret: str = "ret", block_rows: int = series.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """By how much the sums of profits and of squared profits change at each
    candidate ``i``, for rows whose class is 1 up to candidate ``_j``.

    ``top`` is an index past the last candidate.
    """
    numbered = series.number_rows(valid, keys, list(order), pos_col="_sp")
    halo = series.with_halo(numbered, pos_col="_sp", before=1, block_rows=block_rows)
    w = series.block_window(keys, "_sp")
    stepped = series.core_rows(halo.withColumn("_jp", F.lag("_j", 1).over(w)))
    j, jp, r, c = F.col("_j"), F.col("_jp"), F.col(ret), F.col(cost)
    first = F.col("_sp") == 0
    lo, hi = F.least(j, jp), F.greatest(j, jp)
    up_side = j >= jp  # inside the flip range the new position is long

    def piece(position: Column, fee: Column) -> dict[str, Column]:
        pnl = position * r - fee
        return {"s1": pnl, "s2": pnl * pnl}

    zero = F.lit(0.0)
    long_, short = F.lit(1.0), F.lit(-1.0)
    flip_pos = F.when(up_side, long_).otherwise(short)
    first_parts = _events([(F.lit(0), j + 1, piece(long_, c)), (j + 1, top, piece(short, c))])
    later_parts = _events([(F.lit(0), lo + 1, piece(long_, zero)),
                           (lo + 1, hi + 1, piece(flip_pos, 2 * c)),
                           (hi + 1, top, piece(short, zero))])
    events = stepped.select(*keys, F.explode(F.when(first, first_parts)
                                             .otherwise(later_parts)).alias("e"))
    return events.groupBy(*keys, F.col("e.i").alias("i")).agg(
        F.sum("e.s1").alias("s1"), F.sum("e.s2").alias("s2"))


def count_score() -> Column:
    """The score that ``metric_name`` asks for, from counts and rates."""
    return (F.when(F.col("metric_name") == "accuracy", F.col("accuracy"))
            .when(F.col("metric_name").isin("balanced_accuracy", "balanced"),
                  F.when(((F.col("tp") + F.col("fn")) > 0) & ((F.col("tn") + F.col("fp")) > 0),
                         F.col("balanced_accuracy")))
            .when(F.col("metric_name") == "f1", F.col("f1")))


def known_settings(runs: DataFrame) -> DataFrame:
    """``(run_id, metric_name, cost)`` of the runs with a known metric; others are logged."""
    settings = runs.select("run_id", F.lower("threshold_metric").alias("metric_name"), "cost")
    bad = settings.filter(~F.col("metric_name").isin(*METRICS)).select("run_id").collect()
    if bad:
        log.warning("runs with an unknown threshold metric: %s", [r["run_id"] for r in bad])
    return settings.filter(F.col("metric_name").isin(*METRICS))


def threshold_sweep(rows: DataFrame, runs: DataFrame, prob: str = "prob_cal",
                    order: Sequence[str] = ("ts", "pred_id")) -> DataFrame:
    """Score of every candidate per run by the run's ``threshold_metric``.

    ``rows`` are a run's validation predictions with ``run_id``, ``y``,
    ``ret`` and ``prob``; ``runs`` carries ``run_id``, ``threshold_metric``
    and ``cost``. A run with an unknown metric name fails alone: it gets no
    rows and is logged.
    """
    settings = known_settings(runs)
    labelled = rows.filter(F.col("y").isNotNull()).join(settings, "run_id")
    counted = count_sweep(labelled.filter(F.col("metric_name") != "sharpe"), ["run_id"],
                          prob=prob)
    traded = sharpe_sweep(labelled.filter(F.col("metric_name") == "sharpe"), ["run_id"],
                          list(order), prob=prob)
    score_counts = counted.join(settings, "run_id").select(
        "run_id", "i", "metric_name",
        count_score().alias("score"))
    score_sharpe = traded.join(settings, "run_id").select(
        "run_id", "i", "metric_name", F.col("sharpe").alias("score"))
    return (score_counts.unionByName(score_sharpe)
            .select("run_id", F.col("i").cast("int"), candidate(F.col("i")).alias("thr"),
                    F.col("metric_name").alias("metric"), "score"))


def select_threshold(sweep: DataFrame, rows: DataFrame) -> DataFrame:
    """Best candidate per run (first index on ties); 0.5 with ``fallback``
    when the validation rows hold fewer than two labels or no score exists.
    One row per run present in ``rows``."""
    labels = rows.filter(F.col("y").isNotNull()).groupBy("run_id").agg(
        F.countDistinct("y").alias("_labels"))
    per_run = rows.select("run_id").distinct().join(labels, "run_id", "left")
    best = (sweep.filter(F.col("score").isNotNull() & ~F.isnan("score"))
            .groupBy("run_id")
            .agg(F.max_by(F.struct("thr", "score"),
                          F.struct(F.col("score"), -F.col("i"))).alias("_best")))
    out = per_run.join(best, "run_id", "left")
    ok = (F.coalesce(F.col("_labels"), F.lit(0)) >= 2) & F.col("_best").isNotNull()
    return out.select("run_id",
                      F.when(ok, F.col("_best.thr")).otherwise(F.lit(FALLBACK_THRESHOLD))
                      .alias("thr"),
                      F.when(ok, F.col("_best.score")).alias("score"),
                      (~ok).alias("fallback"))


SCORE_TIE = 1e-9


def _ranked_candidates(rows: DataFrame, candidates: Sequence[float] | None) -> tuple[DataFrame, DataFrame]:
    """Candidates as ``(run_id, i, thr)``, ascending from ``i`` = 0, and the rows
    with ``_j``, the last candidate at or below their ``prob`` (-1: none)."""
    if candidates is not None:
        steps = sorted({float(c) for c in candidates})
        listed = F.array(*[F.lit(c) for c in steps])
        grid = rows.select("run_id").distinct().select("run_id", F.posexplode(listed).alias("i", "thr"))
        return grid, rows.withColumn("_j", F.size(F.filter(listed, lambda c: c <= F.col("prob"))) - 1)
    values = rows.select("run_id", F.col("prob").alias("thr"))
    ones = rows.select("run_id", F.lit(1.0).alias("thr"))
    grid = materialize(series.number_rows(values.unionByName(ones).distinct(), ["run_id"], ["thr"], pos_col="i"),
                       "candidates")
    return grid, rows.join(grid.select("run_id", F.col("thr").alias("prob"), F.col("i").alias("_j")),
                           ["run_id", "prob"])


def best_candidate(rows: DataFrame, runs: DataFrame, candidates: Sequence[float] | None = None,
                   prob: str = "prob_cal", order: Sequence[str] = ("ts", "pred_id")) -> DataFrame:
    """``(run_id, thr, score)``: the lowest candidate with the best score by the run's metric.

    Without ``candidates``, a run's own distinct probabilities and 1.0 are tried,
    which covers every way a threshold up to 1 can divide its rows. Scores within
    1e-9 are equal. A run whose rows hold fewer than two labels, or without any
    score, gets 0.5 and no score; one with an unknown metric gets no row.
    """
    settings = known_settings(runs)
    labelled = materialize(
        rows.filter(F.col("y").isNotNull() & F.col(prob).isNotNull()).join(settings, "run_id")
        .select("run_id", *order, F.col(prob).alias("prob"), F.col("y").cast("double").alias("y"), "ret", "cost",
                "metric_name"), "labelled")
    grid, placed = _ranked_candidates(labelled, candidates)
    placed = materialize(placed, "placed")
    trades = F.col("metric_name") == "sharpe"

    # A row counts as class 0 from the first candidate above its probability on.
    turned = placed.filter(~trades).groupBy("run_id", (F.col("_j") + 1).alias("i")).agg(
        F.sum("y").alias("_up"), F.sum(1 - F.col("y")).alias("_down"))
    totals = placed.filter(~trades).groupBy("run_id", "metric_name").agg(
        F.sum("y").alias("_ups"), F.sum(1 - F.col("y")).alias("_downs"))
    counted = grid.join(totals, "run_id").join(turned, ["run_id", "i"], "left")
    for source, out in (("_up", "fn"), ("_down", "tn")):
        counted = series.running_sum(counted, ["run_id"], source, out, pos_col="i")
    counted = counted.withColumns({"tp": F.col("_ups") - F.col("fn"), "fp": F.col("_downs") - F.col("tn")})
    by_count = counted.withColumns(rates_from_counts()).select("run_id", "thr", count_score().alias("score"))

    traded = placed.filter(trades & F.col("ret").isNotNull())
    sizes = traded.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    past_last = F.lit(2**31 - 1)
    profits = grid.join(sizes, "run_id").join(
        profit_steps(traded, ["run_id"], order, past_last), ["run_id", "i"], "left")
    for name in ("s1", "s2"):
        profits = series.running_sum(profits.withColumnRenamed(name, f"_{name}"), ["run_id"], f"_{name}", name,
                                     pos_col="i")
    by_profit = profits.select("run_id", "thr", *profit_rates()).select("run_id", "thr", F.col("sharpe").alias("score"))

    scores = materialize(by_count.unionByName(by_profit).filter("score is not null and not isnan(score)"), "scores")
    top = scores.groupBy("run_id").agg(F.max("score").alias("score"))
    first = (scores.join(top.withColumnRenamed("score", "_best"), "run_id")
             .filter(F.col("score") > F.col("_best") - SCORE_TIE)
             .groupBy("run_id").agg(F.min("thr").alias("thr"), F.max("_best").alias("score")))
    labels = labelled.groupBy("run_id").agg((F.min("y") < F.max("y")).alias("_both"))
    chosen = F.col("_both") & F.col("thr").isNotNull()
    return labels.join(first, "run_id", "left").select(
        "run_id", F.when(chosen, F.col("thr")).otherwise(F.lit(FALLBACK_THRESHOLD)).alias("thr"),
        F.when(chosen, F.col("score")).alias("score"))
