"""Sinks: the per-run test prediction log as comma-separated files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_COLUMNS = ["timestamp", "target_close", "y_true", "y_pred", "prob", "log_return",
               "long_signal", "pnl_signal"]


def write_prediction_logs(rows: DataFrame, out_dir: str) -> list[str]:
    """Write one CSV file with a header per run, rows in time order.

    ``rows`` carry ``run_id``, ``asset`` (the run's target) and the log
    columns. The close column is named ``{target}_close``. Files land in
    ``{out_dir}/target={asset}/run_id={run_id}/``; runs without rows write
    nothing. Returns the target folders written.

    As headers differ between targets, lines are made first, and one job
    writes those of all runs.
    """
    keys = [F.col("asset").alias("target"), "run_id"]
    header = [F.concat("asset", F.lit("_close")) if c == "target_close" else F.lit(c) for c in LOG_COLUMNS]
    heads = rows.select("asset", "run_id").distinct().select(
        *keys, F.lit(None).cast("timestamp").alias("_at"), F.to_csv(F.struct(*[h.alias(c) for h, c in zip(header, LOG_COLUMNS)])).alias("line"))
    lines = rows.select(*keys, F.col("timestamp").alias("_at"), F.to_csv(F.struct(*LOG_COLUMNS)).alias("line"))
    # The lines are finished: with separator and quote set to control characters they are written as they are.
    plain = {"sep": "\u0001", "quote": "\u0000", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    (heads.unionByName(lines).repartition("target", "run_id")
     .sortWithinPartitions("target", "run_id", F.col("_at").asc_nulls_first()).drop("_at")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**plain).partitionBy("target", "run_id").csv(out_dir))
    return [f"{out_dir}/target={r['asset']}" for r in rows.select("asset").distinct().orderBy("asset").collect()]
