"""Multi-asset study panels on the panel row axis.

A study names a target asset and an ordered list of member assets. Its panel
axis is every time at which at least one member has a bar (a full outer
alignment on exact times, gaps never filled). Cross-asset features - rolling
correlations, the target's volatility regime and the next-row target - count
panel rows, so a time where only another member traded still moves every
frame. The panel stays long (one row per study, time and member); the wide
``{asset}_{feature}`` view is a map built per panel row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import log_ratio, simple_return
from candlewick.operators import series
from candlewick.operators.indicators import FEATURE_COLUMNS
from candlewick.operators.quantiles import approx_quantiles, exact_quantiles

CORR_SHORT, CORR_SHORT_MIN = 30, 10
CORR_LONG, CORR_LONG_MIN = 90, 30
CORR_CHUNK = 10_000  # rows whose windows are laid out at a time
REGIME_ROWS, REGIME_MIN = 30, 15
REGIME_QUANTILES = {"q33": 0.33, "q66": 0.66}
TARGET_COLUMNS = ["close_t", "close_t1", "ret_next", "logret_next", "y_up"]


def study_members(studies: DataFrame) -> DataFrame:
    """``(study_id, target, member_idx, asset, is_target)`` per study member."""
    return (studies.select("study_id", "target", F.posexplode("members").alias("member_idx",
                                                                               "asset"))
            .withColumn("is_target", F.col("asset") == F.col("target")))


def member_rows(studies: DataFrame, table: DataFrame) -> DataFrame:
    """Every row of ``table`` (keyed by asset, ts) of every study member."""
    return study_members(studies).join(table, "asset")


def panel_axis(studies: DataFrame, table: DataFrame) -> DataFrame:
    """One row per study and time with ``row_pos``, the members present (in
    member order), their count and the target's close."""
    rows = member_rows(studies, table.select("asset", "ts", "close"))
    axis = rows.groupBy("study_id", "ts").agg(
        F.array_sort(F.collect_list(F.struct("member_idx", "asset"))).alias("_present"),
        F.max(F.when(F.col("is_target"), F.col("close"))).alias("main_close"))
    axis = axis.select("study_id", "ts",
                       F.transform("_present", lambda e: e["asset"]).alias("present"),
                       F.size("_present").cast("int").alias("n_present"), "main_close")
    return series.number_rows(axis, ["study_id"], ["ts"], pos_col="row_pos")


def _target_on_axis(axis: DataFrame, studies: DataFrame, table: DataFrame,
                    cols: list[str]) -> DataFrame:
    target = (studies.select("study_id", F.col("target").alias("asset"))
              .join(table.select("asset", "ts", *cols), "asset").drop("asset"))
    return axis.join(target, ["study_id", "ts"], "left")


def rolling_correlation(axis: DataFrame, studies: DataFrame, features: DataFrame,
                        block_rows: int = series.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per study, panel row and other member: Pearson correlation of the
    target's and the member's ``ret1`` over 30 and 90 panel rows, complete
    pairs only, NULL below 10 / 30 pairs or with zero variance."""
    others = study_members(studies).filter(~F.col("is_target")).select(
        "study_id", F.col("asset").alias("other"))
    base = _target_on_axis(axis.select("study_id", "ts", "row_pos"), studies, features,
                           ["ret1"]).withColumnRenamed("ret1", "_x")
    pairs = base.join(others, "study_id").join(
        features.select(F.col("asset").alias("other"), "ts", F.col("ret1").alias("_y")),
        ["other", "ts"], "left")
    halo = series.with_halo(pairs.select("study_id", "ts", "row_pos", "other", "_x", "_y"), pos_col="row_pos",
                            before=CORR_LONG - 1, block_rows=max(block_rows, CORR_LONG))

    def correlate(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row_pos")
        x, y = (rows.column(c).to_numpy() for c in ("_x", "_y"))
        found = {name: pa.array(trailing_correlation(x, y, n, least), from_pandas=True)
                 for name, n, least in (("corr30", CORR_SHORT, CORR_SHORT_MIN), ("corr90", CORR_LONG, CORR_LONG_MIN))}
        return pa.table({**{c: rows.column(c) for c in ("study_id", "ts", "other", series.HALO)}, **found})

    out = halo.groupBy("study_id", "other", series.BLOCK).applyInArrow(
        correlate, f"study_id long, ts timestamp, other string, {series.HALO} boolean, corr30 double, corr90 double")
    return out.filter(~F.col(series.HALO)).drop(series.HALO)


def trailing_correlation(x: np.ndarray, y: np.ndarray, n: int, least: int) -> np.ndarray:
    """Pearson correlation of the complete pairs among the last ``n`` rows; NaN below ``least`` pairs or with a constant side."""
    whole = ~(np.isnan(x) | np.isnan(y))
    before = np.full(n - 1, np.nan)
    x, y = (sliding_window_view(np.append(before, np.where(whole, v, np.nan)), n) for v in (x, y))
    found = np.full(len(x), np.nan)
    for start in range(0, len(x), CORR_CHUNK):
        part = slice(start, start + CORR_CHUNK)
        known = ~np.isnan(x[part])
        count = known.sum(axis=1)

        def centred(v: np.ndarray) -> np.ndarray:
            # Taking the smallest value off first leaves exact zeros of a constant side.
            v = np.where(known, v - np.min(v, axis=1, initial=np.inf, where=known)[:, None], 0.0)
            return np.where(known, v - (v.sum(axis=1) / np.maximum(count, 1))[:, None], 0.0)

        a, b = centred(x[part]), centred(y[part])
        sxx, syy, sxy = (np.einsum("ij,ij->i", p, q) for p, q in ((a, a), (b, b), (a, b)))
        ok = (count >= least) & (sxx > 0) & (syy > 0)
        found[part][ok] = np.clip(sxy[ok] / np.sqrt(sxx[ok] * syy[ok]), -1.0, 1.0)
    return found


def target_volatility(axis: DataFrame, studies: DataFrame, features: DataFrame,
                      block_rows: int = series.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``vol30``: sample deviation of the target's ``ret1`` over 30 panel
    rows (15 values needed)."""
    base = _target_on_axis(axis.select("study_id", "ts", "row_pos"), studies, features,
                           ["ret1"])
    halo = series.with_halo(base, pos_col="row_pos", before=REGIME_ROWS - 1,
                            block_rows=max(block_rows, REGIME_ROWS))
    frame = series.block_window(["study_id"], "row_pos").rowsBetween(-(REGIME_ROWS - 1), 0)
    vol = F.when(F.count("ret1").over(frame) >= REGIME_MIN, F.stddev_samp("ret1").over(frame))
    return series.core_rows(halo.withColumn("vol30", vol)).select(
        "study_id", "ts", "row_pos", "vol30")


def regime_cutoffs(vol: DataFrame, approximate: bool = False) -> DataFrame:
    """Per study: the 0.33 / 0.66 quantiles of ``vol30`` over the whole panel
    (all splits included, as the regime flags are defined)."""
    if approximate:
        return approx_quantiles(vol, ["study_id"], "vol30", REGIME_QUANTILES)
    return exact_quantiles(vol, ["study_id"], "vol30", REGIME_QUANTILES)


def volatility_regime(vol: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Low / middle / high flags (1.0 or 0.0) of each panel row."""
    s, lo, hi = F.col("vol30"), F.col("q33"), F.col("q66")

    def flag(cond):
        return F.when(s.isNotNull() & cond, F.lit(1.0)).otherwise(F.lit(0.0))

    return vol.join(cutoffs.select("study_id", "q33", "q66"), "study_id", "left").select(
        "study_id", "ts", "row_pos", "vol30",
        flag(s <= lo).alias("regime_low"), flag((s > lo) & (s < hi)).alias("regime_mid"),
        flag(s >= hi).alias("regime_high"))


def forward_return(axis: DataFrame, block_rows: int = series.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Target close now and on the next panel row, and the returns between."""
    halo = series.with_halo(axis.select("study_id", "ts", "row_pos", "main_close"),
                            pos_col="row_pos", after=1, block_rows=block_rows)
    w = series.block_window(["study_id"], "row_pos")
    nxt = halo.withColumn("close_t1", F.lead("main_close", 1).over(w))
    core = series.core_rows(nxt)
    c0, c1 = F.col("main_close"), F.col("close_t1")
    return core.select("study_id", "ts", "row_pos", c0.alias("close_t"), c1.alias("close_t1"),
                       simple_return(c1, c0).alias("ret_next"),
                       log_ratio(c1, c0).alias("logret_next"))


def direction_label(forward: DataFrame, studies: DataFrame) -> DataFrame:
    """Up (1) / down (0) / neutral (NULL) label by the study's margin, rows
    without both closes dropped; neutral rows dropped when the policy is
    exactly ``drop``."""
    settings = studies.select("study_id", F.col("margin_tau").alias("_tau"),
                              F.col("neutral_policy").alias("_policy"))
    r, tau = F.col("logret_next"), F.col("_tau")
    label = (F.when(tau > 0, F.when(r > tau, 1).when(r < -tau, 0))
             .otherwise(F.when(r > 0, 1).otherwise(0))).cast("int")
    rows = (forward.filter(F.col("close_t").isNotNull() & F.col("close_t1").isNotNull())
            .join(settings, "study_id").withColumn("y_up", label))
    keep = (F.col("_policy") != "drop") | F.col("y_up").isNotNull()
    return rows.filter(keep).drop("_tau", "_policy")


def feature_maps(studies: DataFrame, features: DataFrame, corr: DataFrame, regime: DataFrame) -> DataFrame:
    """``(study_id, ts, features)``: the wide panel row as a map, NULL values left out.

    Rows are brought together as plain numbers; the long names are put to them afterwards.
    """
    columns = [FEATURE_COLUMNS, ["corr30", "corr90"], ["regime_low", "regime_mid", "regime_high"]]
    targets = studies.select("study_id", "target")

    def part(rows: DataFrame, kind: int, owner: Column) -> DataFrame:
        values = F.array(*[F.col(c).cast("double") for c in columns[kind]])
        return rows.select("study_id", "ts", F.struct(F.lit(kind).alias("kind"), owner.alias("owner"), values.alias("values")).alias("part"))

    parts = (part(member_rows(studies, features.select("asset", "ts", *FEATURE_COLUMNS)), 0, F.col("asset"))
             .unionByName(part(corr.join(targets, "study_id"), 1, F.concat_ws("_", "target", "other")))
             .unionByName(part(regime.join(targets, "study_id"), 2, F.col("target"))))
    names = F.array(*[F.array(*map(F.lit, own)) for own in columns])

    def entries(p: Column) -> Column:
        return F.zip_with(F.get(names, p["kind"]), p["values"], lambda name, value: F.struct(
            F.concat_ws("_", p["owner"], name).alias("key"), value.alias("value")))

    found = F.filter(F.flatten(F.transform("parts", entries)), lambda e: e["value"].isNotNull())
    return parts.groupBy("study_id", "ts").agg(F.collect_list("part").alias("parts")).select(
        "study_id", "ts", F.map_from_entries(F.array_sort(found)).alias("features"))


def _feature_order(section: int, member: Column, column: Column) -> Column:
    """Features go by section, then by member, then by the member's column."""
    return F.struct(F.lit(section).alias("section"), member.cast("int").alias("member"),
                    column.cast("int").alias("column")).alias("_order")


def feature_names(studies: DataFrame, features: DataFrame) -> DataFrame:
    """Per study, the ordered model input features: each member's columns
    that are non-null somewhere, the target's correlations with members whose
    ``ret1`` exists, then the three regime flags."""
    present = features.groupBy("asset").agg(*[F.count(c).alias(c) for c in FEATURE_COLUMNS])
    members = study_members(studies).join(present, "asset", "left")
    member_names = members.select(
        "study_id", "member_idx",
        F.posexplode(F.array(*[
            F.when(F.coalesce(F.col(c), F.lit(0)) > 0, F.concat(F.col("asset"), F.lit(f"_{c}")))
            for c in FEATURE_COLUMNS])).alias("col_idx", "feature")).select(
        "study_id", _feature_order(0, F.col("member_idx"), F.col("col_idx")), "feature")
    corr_names = (members.filter(~F.col("is_target") & (F.coalesce(F.col("ret1"), F.lit(0)) > 0))
                  .select("study_id", "member_idx", "target", "asset",
                          F.posexplode(F.array(F.lit("corr30"), F.lit("corr90")))
                          .alias("k", "suffix"))
                  .select("study_id", _feature_order(1, F.col("member_idx"), F.col("k")),
                          F.concat_ws("_", "target", "asset", "suffix").alias("feature")))
    regime_names = studies.select(
        "study_id", F.posexplode(F.array(*[F.lit(f"regime_{k}")
                                           for k in ("low", "mid", "high")])).alias("k", "s"),
        "target").select("study_id", _feature_order(2, F.lit(0), F.col("k")),
                         F.concat_ws("_", "target", "s").alias("feature"))
    names = (member_names.unionByName(corr_names).unionByName(regime_names)
             .filter(F.col("feature").isNotNull()))
    w = Window.partitionBy("study_id").orderBy("_order")
    return names.select("study_id", (F.row_number().over(w) - 1).cast("int").alias("idx"),
                        "feature")


def without_features(names: DataFrame, dropped: Sequence[str]) -> DataFrame:
    """The feature list without the named features, numbered anew."""
    w = Window.partitionBy("study_id").orderBy("idx")
    return names.filter(~F.col("feature").isin(list(dropped))).withColumn("idx", F.row_number().over(w) - 1)
