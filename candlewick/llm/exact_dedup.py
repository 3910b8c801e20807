"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A new batch is
reduced to one row per distinct text, compared with the index by a sort-merge
anti-join, and the texts not seen before are appended. Only digests are
shuffled, never texts.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import fresh_dir, materialize, read_table


def normalised(text: Column) -> Column:
    """The text that is compared: A-Z lower-cased, everything else as it is; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


class DigestIndex:
    """Digests of all texts taken in so far, with the id of the row that stays.

    ``location`` is a folder every executor reaches; an index found there is
    continued. ``buckets`` is fixed when the index is first written, defaults
    to the session's number of shuffle partitions, and is kept with the index,
    because a session that counts on another number would miss stored digests.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark = spark
        stored = f"{location}/_buckets"  # hidden from readers of the table
        try:
            self.buckets = spark.read.schema("buckets int").json(stored).first()["buckets"]
        except AnalysisException:  # a new index
            self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.createDataFrame([(self.buckets,)], "buckets int").write.json(stored)
        self.table = "text_digests_" + hashlib.sha256(location.encode()).hexdigest()[:16]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'")

    def add(self, batch: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Take in a batch; return (id, keep_id, group_size, kept, digest) for each of its rows.

        Of equal texts within a batch the row with the largest id stays, unless
        an earlier batch brought the text: then that batch's row stays and all
        of this batch's are dropped. ``group_size`` counts the batch's rows with
        the text. Null texts count as empty ones; rows that repeat an id and a
        text are treated alike; other columns are not read. Taking in the same
        batch again, as after a failure, changes nothing.
        """
        rows = materialize(batch.select(
            F.col(id_column).cast("long").alias("id"),
            F.unhex(F.sha2(normalised(F.col(text_column)), 256)).alias("digest")), "digests")
        texts = materialize(rows.groupBy("digest").agg(
            F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "distinct-texts")
        unseen = texts.join(self.spark.table(self.table).hint("merge"), "digest", "left_anti")
        (unseen.select("digest", "keep_id").repartition(self.buckets, "digest")
         .write.insertInto(self.table))
        known = self.spark.table(self.table).hint("merge")
        # Written first, so that the join below shuffles both sides and a text
        # with very many copies can be split.
        verdicts = materialize(texts.drop("keep_id").join(known, "digest"), "verdicts")
        return rows.join(verdicts, "digest").select(
            "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: the copy that stays, the number of copies and the text's SHA-256."""
    index = DigestIndex(spark, fresh_dir(spark, "digest-index"))
    return index.add(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))
