"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept, written as Parquet and
read again, so a lost executor costs one stage at most. All stages but the last
return the columns of the documents table, whatever they are; they need doc_id,
text and source. Every row is judged by itself, also where rows share an id or
have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.exact_dedup import DigestIndex
from candlewick.llm.jaccard_join import similar_documents
from candlewick.llm.mixing import fair_mix, plan_mix
from candlewick.llm.packing import pack, read_definition
from candlewick.llm.toxicity import fit_toxicity, score_toxicity
from candlewick.session import fresh_dir, materialize, read_table


#: Fewer than packing alone would keep: workers still hold the memory of earlier stages.
REMEMBERED_WORDS = 400_000


#: Names a row within a stage.
ROW = "_pipeline_row"


def _named(docs: DataFrame) -> DataFrame:
    """Add ``ROW``: the id where ids tell all rows apart, else a number that each row gets and keeps."""
    if docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "named-rows")


def _texts(named: DataFrame) -> DataFrame:
    """What the operators read, with the row's name as its id."""
    return named.select(F.col(ROW).alias("doc_id"), "text", "source")


def _without(named: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose name is not among the dropped ones (first column)."""
    names = materialize(dropped.select(F.col(dropped.columns[0]).alias(ROW)).distinct(), "dropped")
    return named.join(names, ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier fitted on the labels finds toxic."""
    model, named = fit_toxicity(docs, read_table(spark, sf_dir, "labels")), _named(docs)
    return _without(named, score_toxicity(_texts(named), model).filter("score >= 0.5").select("doc_id"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    named = _named(docs)
    return _without(named, DigestIndex(spark, fresh_dir(spark, "digest-index")).add(_texts(named)).filter("NOT kept").select("id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id where ids are unique."""
    named = _named(docs)
    return _without(named, similar_documents(_texts(named)).filter("doc_id <> class_id").select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, in mixed order."""
    named = _named(docs)
    mix = materialize(fair_mix(*plan_mix(_texts(named))).select(F.col("id").alias(ROW), F.col("finish").alias("_finish")), "mix")
    return named.join(mix, ROW).orderBy("_finish").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' token ids into full training sequences."""
    return pack(docs, read_definition(), remembered=REMEMBERED_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the documents table to the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
