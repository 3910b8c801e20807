"""Training samples from a labelled panel: splits, scaling and windows.

The sample axis of a study is its labelled panel rows in time order
(``pos`` 0-based). Random-mode studies split the eligible window ends by a
seeded hash order with exact sizes; chronological studies split rows by
inclusive date ranges. Scaling statistics are robust (median centre,
10-90 percentile range) and exact; windows are the last ``W`` scaled rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators import series
from candlewick.operators.quantiles import approx_quantiles, exact_quantiles

SPLITS = ["train", "val", "test"]
RATIO_TOLERANCE = 1e-5
SCALE_QUANTILES = {"q10": 0.1, "center": 0.5, "q90": 0.9}
MIN_POSITIVE_RATE = 1e-6


def sample_axis(labelled: DataFrame) -> DataFrame:
    """Labelled panel rows with their 0-based position ``pos`` per study."""
    return series.number_rows(labelled, ["study_id"], ["ts"], pos_col="pos")


def eligible_ends(axis: DataFrame, studies: DataFrame) -> DataFrame:
    """Rows that can end a full window: labelled and ``pos >= window - 1``."""
    w = studies.select("study_id", "window")
    return (axis.join(w, "study_id")
            .filter(F.col("y_up").isNotNull() & (F.col("pos") >= F.col("window") - 1))
            .drop("window"))


def split_shares(studies: DataFrame) -> DataFrame:
    """Normalised split shares (kept as given when they sum to 1 within 1e-5)."""
    total = F.col("train_ratio") + F.col("val_ratio") + F.col("test_ratio")
    keep = F.abs(total - 1.0) <= RATIO_TOLERANCE
    return studies.select(
        "study_id", "seed",
        *[F.when(keep, F.col(f"{s}_ratio")).otherwise(F.col(f"{s}_ratio") / total)
          .alias(f"_{s}_share") for s in SPLITS])


def random_split(ends: DataFrame, studies: DataFrame) -> DataFrame:
    """Exact-size seeded split of window ends into train, val and test.

    The order is ``xxhash64(seed, study_id, ts)``: a pure function of the
    seed and the row, so any cluster and partitioning gives the same split.
    Ranks come from the blocked :func:`~candlewick.operators.series.number_rows`.
    """
    shares = split_shares(studies)
    keyed = ends.join(shares, "study_id").withColumn(
        "_h", F.xxhash64(F.col("seed"), F.col("study_id"), F.col("ts")))
    ranked = series.number_rows(keyed, ["study_id"], ["_h", "ts"], pos_col="_rank")
    counts = ends.groupBy("study_id").agg(F.count(F.lit(1)).alias("_n"))
    sized = ranked.join(counts, "study_id").withColumns({
        "_n_train": F.floor(F.col("_n").cast("double") * F.col("_train_share")),
        "_n_val": F.floor(F.col("_n").cast("double") * F.col("_val_share"))})
    split = (F.when(F.col("_rank") < F.col("_n_train"), F.lit("train"))
             .when(F.col("_rank") < F.col("_n_train") + F.col("_n_val"), F.lit("val"))
             .otherwise(F.lit("test")))
    return sized.withColumn("split", split).drop(
        "_h", "_rank", "_n", "_n_train", "_n_val", "seed",
        *[f"_{s}_share" for s in SPLITS])


def time_split(rows: DataFrame, studies: DataFrame) -> DataFrame:
    """One row per (row, split) whose inclusive date range holds its ``ts``;
    an end date covers its whole day and a NULL test end is open."""
    def day(c: str) -> Column:
        return F.to_timestamp(F.col(c).cast("date"))

    def next_day(c: str) -> Column:
        return F.to_timestamp(F.date_add(F.col(c).cast("date"), 1))

    ranges = studies.select(
        "study_id",
        F.array(
            F.struct(F.lit("train").alias("split"), day("train_start").alias("lo"),
                     next_day("train_end").alias("hi")),
            F.struct(F.lit("val").alias("split"), day("val_start").alias("lo"),
                     next_day("val_end").alias("hi")),
            F.struct(F.lit("test").alias("split"), day("test_start").alias("lo"),
                     next_day("test_end").alias("hi"))).alias("_ranges"))
    ts = F.col("ts")
    hits = F.filter("_ranges", lambda r: (ts >= r["lo"]) & (r["hi"].isNull() | (ts < r["hi"])))
    return (rows.join(ranges, "study_id")
            .select("*", F.explode(F.transform(hits, lambda r: r["split"])).alias("split"))
            .drop("_ranges"))


def coverage_weights(axis: DataFrame, ends: DataFrame, studies: DataFrame,
                     block_rows: int = series.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``end_split`` of each axis row and ``weight``: the number of training
    window ends ``e`` with ``pos <= e <= pos + window - 1``.

    Computed as a difference of cumulative counts looked up with equi-joins,
    so each study's own window length needs no literal frame.
    """
    marked = (axis.select("study_id", "ts", "pos")
              .join(ends.select("study_id", "ts", F.col("split").alias("end_split")),
                    ["study_id", "ts"], "left")
              .withColumn("_is_train", F.coalesce((F.col("end_split") == "train").cast("long"),
                                                  F.lit(0).cast("long"))))
    cum = series.running_sum(marked, ["study_id"], "_is_train", "_cum", pos_col="pos",
                             block_rows=block_rows)
    sizes = axis.groupBy("study_id").agg(F.max("pos").alias("_last"))
    windows = studies.select("study_id", "window")
    base = cum.join(sizes, "study_id").join(windows, "study_id")
    lookup = cum.select("study_id", F.col("pos").alias("_at"), F.col("_cum").alias("_c"))
    far = F.least(F.col("pos") + F.col("window") - 1, F.col("_last"))
    with_far = base.withColumn("_far", far).join(
        lookup.withColumnRenamed("_at", "_far").withColumnRenamed("_c", "_cum_far"),
        ["study_id", "_far"], "left")
    weight = F.col("_cum_far") - F.col("_cum") + F.col("_is_train")
    return with_far.select("study_id", "ts", "pos", "end_split",
                           weight.cast("long").alias("weight"))


def long_values(rows: DataFrame, names: DataFrame, weight: str | None = None) -> DataFrame:
    """``(study_id, feature, value[, weight])`` for every row and listed feature."""
    cols = ["study_id", "ts", "features"] + ([weight] if weight else [])
    return (rows.select(*cols).join(names.select("study_id", "feature"), "study_id")
            .select("study_id", "feature", F.try_element_at(F.col("features"), F.col("feature")).alias("value"),
                    *([F.col(weight)] if weight else [])))


def _scaler_from_quantiles(stats: DataFrame, names: DataFrame) -> DataFrame:
    spread = F.col("q90") - F.col("q10")
    return names.select("study_id", "feature").join(stats, ["study_id", "feature"], "left").select(
        "study_id", "feature", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "q10", "center", "q90",
        F.when(F.col("center").isNotNull(),
               F.when(spread == 0, F.lit(1.0)).otherwise(spread)).alias("scale"),
        F.when(F.col("center").isNotNull(), F.lit(0.0)).alias("fill"))


def robust_scaler(rows: DataFrame, names: DataFrame, weight: str | None = None,
                  approximate: bool = False) -> DataFrame:
    """Per study and feature: ``n``, ``center`` (median), ``scale``
    (q90 - q10, 1 when 0) and ``fill`` (0), NULL statistics without values.
    With ``weight`` every row counts that many times."""
    values = long_values(rows, names, weight)
    if approximate:
        stats = approx_quantiles(values, ["study_id", "feature"], "value", SCALE_QUANTILES)
    else:
        stats = exact_quantiles(values, ["study_id", "feature"], "value", SCALE_QUANTILES,
                                weight=weight)
    return _scaler_from_quantiles(stats, names)


def scaler_arrays(scaler: DataFrame, names: DataFrame) -> DataFrame:
    """One row per study: feature names and statistics as an array in
    feature-list order (small enough to broadcast)."""
    joined = names.join(scaler.select("study_id", "feature", "center", "scale", "fill"),
                        ["study_id", "feature"], "left")
    return joined.groupBy("study_id").agg(
        F.array_sort(F.collect_list(F.struct("idx", "feature", "center", "scale", "fill")))
        .alias("_scaler"))


def _scaled_vectors(features: pa.Array, study: pa.Array, scaler: pa.Array) -> pa.Array:
    """The scaled vector of each row; ``scaler`` is the same for all rows of a study."""
    offsets = features.offsets.to_numpy()
    keys = features.keys.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    items = features.items.slice(offsets[0], offsets[-1] - offsets[0])
    row, code = np.repeat(np.arange(len(features)), np.diff(offsets)), keys.indices.to_numpy()
    values = np.full((len(features), len(keys.dictionary) + 1), np.nan)  # the last column is for features without any value
    known = np.zeros(values.shape, bool)
    values[row, code], known[row, code] = items.to_numpy(zero_copy_only=False), items.is_valid().to_numpy(zero_copy_only=False)
    vectors = np.empty(len(features), object)
    _, first, group = np.unique(study.to_numpy(), return_index=True, return_inverse=True)
    for k, start in enumerate(first):
        own, stats = np.flatnonzero(group == k), scaler[int(start)].values
        center, scale, fill = (stats.field(c).to_numpy(zero_copy_only=False) for c in ("center", "scale", "fill"))
        column = pc.fill_null(pc.index_in(stats.field("feature"), keys.dictionary), len(keys.dictionary)).to_numpy()
        at = np.ix_(own, column)
        with np.errstate(all="ignore"):
            x = np.where(known[at], (values[at] - center) / scale, fill)
        vectors[own] = list(np.where(np.isfinite(x), x, 0.0).astype(np.float32))
    lengths = [len(v) for v in vectors]
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(np.concatenate(vectors)))


def scale_rows(rows: DataFrame, arrays: DataFrame) -> DataFrame:
    """Add ``x``: every listed feature scaled, gaps filled, non-finite zeroed,
    in feature-list order, as ``array<float>``.

    Spark looks a map's keys through for every feature, which takes the square
    of their number, so whole batches of rows are laid out as matrices instead.
    """
    @F.arrow_udf("array<float>")
    def scaled(features: pa.Array, study: pa.Array, scaler: pa.Array) -> pa.Array:
        return _scaled_vectors(features, study, scaler)

    return rows.join(arrays, "study_id").withColumn("x", scaled("features", "study_id", "_scaler")).drop("_scaler")


def trailing_windows(df: DataFrame, keys: Sequence[str], pos_col: str, window: int,
                     block_rows: int = series.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``xs``: the ``x`` vectors of the last ``window`` rows (oldest
    first) ending at each row, NULL when fewer rows exist."""
    keys = list(keys)
    halo = series.with_halo(df, pos_col=pos_col, before=window - 1,
                            block_rows=max(block_rows, window))
    frame = series.block_window(keys, pos_col).rowsBetween(-(window - 1), 0)
    collected = halo.withColumn("_xs", F.collect_list("x").over(frame))
    full = F.when(F.col(pos_col) >= window - 1, F.col("_xs"))
    return series.core_rows(collected.withColumn("xs", full).drop("_xs"))


def windows_by_length(df: DataFrame, studies: DataFrame, keys: Sequence[str],
                      pos_col: str) -> DataFrame:
    """:func:`trailing_windows` for every study with its own window length.
    Studies are grouped by length (a handful of distinct values)."""
    lengths = sorted(r["window"] for r in studies.select("window").distinct().collect())
    with_len = df.join(studies.select("study_id", "window"), "study_id")
    if not lengths:
        return (with_len.filter(F.lit(False))
                .withColumn("xs", F.lit(None).cast("array<array<float>>")).drop("window"))
    parts = [trailing_windows(with_len.filter(F.col("window") == w), keys, pos_col, w)
             for w in lengths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("window")


def class_balance(rows: DataFrame, keys: Sequence[str], y: str = "y_up") -> DataFrame:
    """Rows, labelled rows, positives, positive rate and positive weight."""
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count(y).alias("labelled"),
        F.count_if(F.col(y) == 1).alias("positives"))
    p = F.when(F.col("labelled") > 0, F.col("positives") / F.col("labelled"))
    weight = F.when(p == 1, F.lit(1.0)).otherwise(
        (F.lit(1.0) - p) / F.greatest(p, F.lit(MIN_POSITIVE_RATE)))
    return agg.select(*keys, "rows", "labelled", "positives", p.alias("pos_rate"),
                      weight.alias("pos_weight"))


def inverse_class_weights(windows: DataFrame, keys: Sequence[str], y: str = "y") -> DataFrame:
    """Weight ``n / (2 * max(count, 1))`` for both classes of every group."""
    keys = list(keys)
    counts = windows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(y) == 0).alias("_c0"), F.count_if(F.col(y) == 1).alias("_c1"))
    both = counts.select(*keys, "_n", F.explode(F.array(
        F.struct(F.lit(0).alias("y"), F.col("_c0").alias("count")),
        F.struct(F.lit(1).alias("y"), F.col("_c1").alias("count")))).alias("c"))
    return both.select(*keys, F.col("c.y").alias("y"), F.col("c.count").cast("long").alias("count"),
                       (F.col("_n") / (2.0 * F.greatest(F.col("c.count"), F.lit(1))))
                       .alias("weight"))


def balanced_draws(candidates: DataFrame, weights: DataFrame, studies: DataFrame) -> DataFrame:
    """``n`` draws with replacement per study from ``n`` candidate windows,
    each chosen with probability proportional to its class weight.

    Draw ``d`` hashes ``(seed, study, d)`` to pick a class by its weight mass
    and then a uniform rank inside that class; the rank is looked up with an
    equi-join. Each candidate row generates one draw index, so no single task
    expands a study.
    """
    ranked = series.number_rows(candidates, ["study_id"], ["ts"], pos_col="draw")
    by_class = series.number_rows(candidates, ["study_id", "y"], ["ts"], pos_col="_rank")
    mass = weights.select("study_id", "y", (F.col("count") * F.col("weight")).alias("_m"),
                          "count")
    m = mass.groupBy("study_id").agg(
        F.sum(F.when(F.col("y") == 1, F.col("_m"))).alias("_m1"),
        F.sum("_m").alias("_mt"),
        F.max(F.when(F.col("y") == 0, F.col("count"))).alias("_n0"),
        F.max(F.when(F.col("y") == 1, F.col("count"))).alias("_n1"))
    seeds = studies.select("study_id", "seed")
    draws = ranked.select("study_id", "draw").join(m, "study_id").join(seeds, "study_id")

    def unit(salt: int) -> Column:
        h = F.xxhash64(F.col("seed"), F.col("study_id"), F.col("draw"), F.lit(salt))
        return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))

    pick_one = (F.col("_n1") > 0) & ((F.col("_n0") == 0) | (unit(1) * F.col("_mt") < F.col("_m1")))
    chosen = draws.withColumn("y", F.when(pick_one, 1).otherwise(0))
    size = F.when(F.col("y") == 1, F.col("_n1")).otherwise(F.col("_n0"))
    chosen = chosen.withColumn("_rank", F.floor(unit(2) * size).cast("long"))
    return (chosen.join(by_class.select("study_id", "y", "_rank", "ts"), ["study_id", "y", "_rank"])
            .select("study_id", F.col("draw").cast("long"), "ts", F.col("y").cast("int")))
