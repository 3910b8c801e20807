"""Scoring documents by cross-entropy difference between two matched language models.

One model is counted on a target corpus, one on the whole corpus. Both have the
same vocabulary and smoothing, so their losses on a word differ only by what
the corpora say. A document's score is the mean difference: the lower, the
closer to the target.

A document's own words are taken out of the counts before it is scored.
Otherwise the score would mostly tell which documents the target model has seen.

Words are runs of letters and digits or runs of other signs, in their own case,
since odd signs and capitals are what sets much bad text apart. A model's loss
on a word is the mean of two: of the word alone (one added to every count) and
of the word after the one before it (``STRENGTH`` added, spread evenly over the
vocabulary). It thus is a sum of terms that each need one word's or one pair's
counts. Terms of frequent words and pairs are computed where the text is. All
others meet by word or pair, are counted there and give their terms, so no
table of all pairs is ever built.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlewick.llm.text_arrays import WORD_BYTES, SpanHasher, flat_bytes, mixed, slices
from candlewick.session import materialize, read_table

STRENGTH = 2000.0
#: Words and pairs that every task holds, at most. It only saves work: scores are the same with any number.
FREQUENT = 1 << 20
#: One text in so many is searched for pairs that may be frequent, but all texts of a small corpus.
SEARCHED, SEARCHED_AT_LEAST = 64, 20_000
HELD_ROWS = 1 << 21  # counts a task holds before it adds them up
TEXT_END = np.uint64(0x5851F42D4C957F2D)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the text number of every word."""
    data, offsets = flat_bytes(column)
    kind = WORD_BYTES[data] + np.int8(1)
    kind[(data == 32) | ((data >= 9) & (data <= 13))] = 0
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    filled = kind[starts] > 0
    starts, ends = starts[filled], ends[filled]
    return SpanHasher(data)(starts, ends), np.searchsorted(offsets, starts, side="right") - 1


def _keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The key and the text number of every word (even keys) and of every word with what follows it (odd keys)."""
    hashes, text = _words(column)
    following = np.full(len(hashes), TEXT_END)
    same = np.flatnonzero(text[1:] == text[:-1])
    following[same] = hashes[same + 1]
    one = np.uint64(1)
    return np.concatenate((hashes & ~one, mixed(mixed(hashes) + following) | one)).view(np.int64), np.concatenate((text, text))


def _among(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are in the sorted ``keys``, and where."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[place] == wanted, place


def _counted(texts: DataFrame, pairs: np.ndarray | None) -> DataFrame:
    """(key, total, target): how often each word occurs in all texts and in the target's, and each of ``pairs`` (None: all)."""
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def add_up(parts: list[np.ndarray]) -> np.ndarray:
        key, total, target = np.concatenate(parts, axis=1)
        order = np.argsort(key)
        first = np.flatnonzero(np.diff(key[order], prepend=key[order[0]] - 1))
        return np.stack((key[order[first]], np.add.reduceat(total[order], first), np.add.reduceat(target[order], first)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        names = ["key", "total", "target"]
        for batch in slices(batches):
            key, text = _keys(batch.column("text"))
            if shared.value is not None:
                used = (key & 1 == 0) | _among(shared.value, key)[0]
                key, text = key[used], text[used]
            if len(key):
                target = batch.column("target").to_numpy(zero_copy_only=False).astype(np.int64)[text]
                held.append(add_up([np.stack((key, np.ones_like(key), target))]))
            if sum(part.shape[1] for part in held) > HELD_ROWS:
                held = [add_up(held)]
                if held[0].shape[1] > HELD_ROWS // 2:
                    yield pa.record_batch(list(held.pop()), names)
        if held:
            yield pa.record_batch(list(add_up(held)), names)

    rows = texts.select("text", "target").mapInArrow(count, "key long, total long, target long")
    return rows.groupBy("key").agg(F.sum("total").alias("total"), F.sum("target").alias("target"))


def _most_frequent(counts: DataFrame, n: int) -> pa.Table:
    """The keys above the lowest total that leaves at most ``n`` of them, in order."""
    level = F.floor(F.log2("total") * 16)  # steps of 4 %: a small table whatever the counts
    room, least = n, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        if row["count"] > room:
            break
        room, least = room - row["count"], row["level"]
    return counts.filter(level >= least if least is not None else F.lit(False)).orderBy("key").toArrow()


def _common_pairs(texts: DataFrame, n_texts: int) -> np.ndarray:
    """Pairs worth counting first, in order: those that some of the texts hold several times."""
    share = max(1 / SEARCHED, min(1.0, SEARCHED_AT_LEAST / max(1, n_texts)))
    some = texts.filter(F.pmod(F.shiftright("row", 20), F.lit(1 << 20)) < int(share * (1 << 20)))
    counts = materialize(_counted(some, None).filter("key % 2 <> 0 AND total >= 4"), "common-pairs")
    return _most_frequent(counts, FREQUENT).column("key").to_numpy()


def score_documents(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, n_words, target_loss, corpus_loss, difference) of documents (doc_id, text), losses in nats a word.

    The target are the documents whose id is in ``wanted`` (doc_id). Each row is
    scored by what all other rows say. Null and wordless texts have no losses
    (null). Rows that repeat an id are scored one by one; other columns are not
    read; an empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Written first, so that Spark knows how small the ids are and need not shuffle the texts unless they are many.
    marks = materialize(wanted.select(F.col("doc_id").cast("long").alias("doc_id")).distinct(), "target-ids")
    # Named by what it holds, a row has the same name again if its task is repeated; equal rows are told apart at the end.
    texts = texts.join(marks.withColumn("target", F.lit(True)), "doc_id", "left").select(
        "doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"), F.xxhash64("doc_id", "text").alias("row"))
    counts = materialize(_counted(texts, _common_pairs(texts, documents.count())), "frequent-counts")
    size = counts.filter("key % 2 = 0").agg(
        F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total", "target"))).first()
    vocabulary = size["n"]
    frequent = _most_frequent(counts, FREQUENT)
    shared = documents.sparkSession.sparkContext.broadcast(tuple(frequent.column(c).to_numpy() for c in ("key", "target", "total")))
    pair_weight = (vocabulary + 1) / STRENGTH  # a pair's followers are all words and the text's end

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with the sum of its frequent terms, and one for each other word and pair in it."""
        keys, *known_counts = shared.value
        for batch in slices(batches):
            key, text = _keys(batch.column("text"))
            n_words = np.bincount(text, minlength=batch.num_rows) // 2
            order = np.lexsort((key, text))
            key, text = key[order], text[order]
            first = np.flatnonzero(np.concatenate((np.ones(min(1, len(key)), bool), (key[1:] != key[:-1]) | (text[1:] != text[:-1]))))
            n = np.diff(first, append=len(key))
            key, text = key[first], text[first]
            row, target = batch.column("row").to_numpy(), batch.column("target").to_numpy(zero_copy_only=False)
            known, place = _among(keys, key)
            uses, owner, pair = n[known], text[known], key[known] & 1 == 1
            sums = []
            for counted, own in zip(known_counts, (target[owner], True)):
                others = counted[place[known]] - uses * own
                term = np.where(pair, -np.log1p(others * pair_weight), np.log1p(others / STRENGTH) - np.log1p(others))
                sums.append(np.bincount(owner, term * uses, minlength=batch.num_rows).astype(np.float64))
            own = pa.StructArray.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), batch.column("target"), *map(pa.array, sums)],
                                             ["doc_id", "n_words", "target", "target_sum", "corpus_sum"])
            # The texts' own rows meet nothing; their keys only spread them.
            yield pa.record_batch([pa.array(row), pa.array(row), pa.nulls(len(row), pa.int32()), pa.nulls(len(row), pa.bool_()), own],
                                  ["row", "key", "n", "target", "own"])
            row, n, target = row[text[~known]], n[~known], target[text[~known]]
            yield pa.record_batch([pa.array(row), pa.array(key[~known]), pa.array(n, pa.int32()), pa.array(target), pa.nulls(len(row), own.type)],
                                  ["row", "key", "n", "target", "own"])

    rows = texts.mapInArrow(settle, "row long, key long, n int, target boolean, "
                            "own struct<doc_id: long, n_words: long, target: boolean, target_sum: double, corpus_sum: double>")
    alike = W.partitionBy("key")
    in_target = F.when(F.col("target"), F.col("n")).otherwise(0)
    rows = (rows.withColumn("corpus_others", F.sum("n").over(alike) - F.col("n"))
            .withColumn("target_others", F.sum(in_target).over(alike) - in_target)
            .filter("own IS NOT NULL OR corpus_others > 0"))  # what no other text holds adds nothing

    def term(others: Column) -> Column:
        return F.col("n") * F.when(F.col("key") % 2 != 0, -F.log1p(others * pair_weight)).otherwise(
            F.log1p(others / STRENGTH) - F.log1p(others))

    sums = rows.groupBy("row").agg(F.count("own").alias("copies"), F.max("own").alias("own"), *(
        F.sum(F.coalesce(F.col(f"own.{c}_sum"), term(F.col(f"{c}_others")))).alias(c) for c in ("target", "corpus")))

    def loss(model: str, words: int, own: Column) -> Column:
        n = F.col("own.n_words")
        whole = F.log(F.lit(words) - own * n + vocabulary) + float(np.log(vocabulary + 1))
        return F.when(n > 0, (F.col(model) / F.col("copies") / n + whole) / 2).alias(f"{model}_loss")

    return (sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("own.doc_id", "own.n_words", loss("target", size["target"], F.col("own.target").cast("int")),
                    loss("corpus", size["total"], F.lit(1)))
            .withColumn("difference", F.col("target_loss") - F.col("corpus_loss")))


def quality_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's closeness to those labelled as good, against the whole corpus."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").filter("quality = 1"))
