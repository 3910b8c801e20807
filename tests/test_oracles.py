"""Spark evaluation jobs agree with the bundled DuckDB statements."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from candlewick.plans import evaluation
from candlewick.plans.oracles import oracle_queries

KEYS = {
    "threshold_predictions": ["pred_id"], "long_flat_pnl": ["pred_id"],
    "long_short_pnl": ["pred_id"], "classification_metrics": ["run_id", "epoch", "split"],
    "roc_auc": ["run_id", "epoch", "split"], "trade_statistics": ["run_id", "epoch", "split"],
    "epoch_losses": ["run_id", "epoch", "split"], "dedup_training_log": ["run_id", "epoch"],
}


def _utc_naive(frame: pd.DataFrame) -> pd.DataFrame:
    """DuckDB returns zone-aware UTC times, Spark naive UTC; compare as naive."""
    frame = frame.copy()
    for c in frame.columns:
        if isinstance(frame[c].dtype, pd.DatetimeTZDtype):
            frame[c] = frame[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(frame[c]):
            frame[c] = frame[c].astype("datetime64[us]")
    return frame


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("name", sorted(KEYS))
def test_query_matches_sql(spark, folder, name):
    con = duckdb.connect()
    for table in ("predictions", "runs", "training_log"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    want = con.execute(oracle_queries()[name]).df()
    got = getattr(evaluation, name)(spark, folder).toPandas()
    want, got = _utc_naive(want), _utc_naive(got)
    assert sorted(got.columns) == sorted(want.columns)
    keys = KEYS[name]
    m = want.merge(got, on=keys, how="outer", suffixes=("_w", "_g"), indicator=True)
    assert (m["_merge"] == "both").all()
    for c in want.columns:
        if c in keys:
            continue
        a, b = m[f"{c}_w"], m[f"{c}_g"]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            a, b = a.astype(float), b.astype(float)
            same = (a.isna() & b.isna()) | np.isclose(a, b, rtol=1e-9, atol=1e-9)
        else:
            same = (a.isna() & b.isna()) | (a == b)
        assert same.all(), c
