"""Session construction and shared-folder helpers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast of sides that turn out small, skew-join splitting, partition
# coalescing) and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle output to the advisory size rather than keeping the
    # original partition count: the series helpers' block summaries are tiny
    # and would otherwise run as hundreds of near-empty tasks.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "candlewick",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``; jobs never fall back to a
    machine-local folder, because executors on other hosts could not see it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique sub-folder of the shared folder for one run's output."""
    return f"{shared_dir(spark)}/candlewick/{purpose}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str):
    """Read table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_partitioned(spark: SparkSession, path: str, **types: str):
    """Read a partitioned table with the stated types of its partition columns.

    Spark would guess them from the folder names and turn a symbol such as
    ``000001`` into a number.
    """
    stated = {name: StructType.fromDDL(f"{name} {kind}")[name].dataType for name, kind in types.items()}
    schema = StructType([StructField(f.name, stated.get(f.name, f.dataType)) for f in spark.read.parquet(path).schema])
    return spark.read.schema(schema).parquet(path)


def materialize(df, purpose: str = "stage"):
    """Write ``df`` as Parquet into a fresh shared folder and read it back.

    Used at pipeline boundaries where a derived table feeds several later
    steps: it cuts the lineage (a lost executor re-reads the files instead of
    recomputing the whole upstream plan) and stops repeated sub-plans from
    being recomputed for every consumer.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # its schema is known, so no job has to look at the files for it


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run inside give up their shuffle files when they end.

    Otherwise these stay until the driver next collects garbage, so that a job
    of several large steps holds the files of all of them at once.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
