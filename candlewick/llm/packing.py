"""Packing documents into fixed-length training sequences: concatenate and cut.

The first pass tokenizes every document once and notes where it lies within
its partition. Prefix sums over the partitions' token totals then give every
document its global place, and the second pass cuts it at the multiples of the
sequence length. Only the last sequence of all needs padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlewick.llm.text_arrays import slices
from candlewick.session import materialize, read_table

SEQUENCE_TOKENS = 4096
END_ID = 2
#: Words whose ids a Python worker remembers (some 600 bytes each); at this number it starts anew.
REMEMBERED_WORDS = 1_000_000
# Stands between words that are tokenized together; never itself remembered.
MARK = "\x02"
# Signs beyond ASCII may merge with the letter before them. Apostrophes start pieces with letters ('s).
LETTERS_AND_SIGNS = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")


class WordTokenizer:
    """Ids of whole texts, tokenizing each distinct word once.

    For tokenizers that ignore case and whose pieces hold either letters or
    other signs, never white space. A text's ids are then those of its
    blank-separated words in a row, and a word's are those of its letters and
    of the signs behind them. Names of special tokens within a text become these
    tokens, as the tokenizer does by itself. Ids are little-endian unsigned 32-bit.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        self.remembered = remembered
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        #: Whether an id ends a run of letters.
        self.closes = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.closes[[i for piece, i in self.tokenizer.get_vocab().items() if suffix and piece.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, (ends * 4).tolist()):
            self.known[word], start = raw[start:end], end + gap * 4

    def _learn_marked(self, words: Iterable[str]) -> None:
        plain = [w for w in words if MARK not in w]
        ids = self._ids("".join(f"{w} {MARK} " for w in plain))
        self._remember(plain, ids, np.flatnonzero(ids == self.mark[0]), 1)
        self.known.update((w, self._ids(w).tobytes()) for w in words if MARK in w)

    def _learn(self, words: set[str]) -> None:
        split = {w: (m[1].lower() if m[1].isascii() else m[1], m[2])
                 for w in words if (m := LETTERS_AND_SIGNS.fullmatch(w)) and m[1].isalpha()}
        letters = [w for w in {a for a, _ in split.values()} if w not in self.known]
        ids = self._ids(" ".join(letters))
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(letters):
            # Some letters become a letter and an accent, which joins the signs behind it.
            self._learn_marked(words)
            return
        self._remember(letters, ids, ends, 0)
        self._learn_marked({b for _, b in split.values()}.union(words.difference(split)).difference(self.known))
        self.known.update((w, self.known[a] + self.known[b]) for w, (a, b) in split.items())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        parts = [(text or "").replace("\n", " ").split(" ") for text in texts]
        words = set().union(*parts)
        unseen = words.difference(self.known)
        if len(self.known) + len(unseen) > self.remembered:
            self.known.clear()
            unseen = words
        if unseen:
            self._learn(unseen)
        return [b"".join(map(self.known.__getitem__, words)) for words in parts]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str, remembered: int = REMEMBERED_WORDS) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, so that they share the remembered words."""
    return WordTokenizer(definition, remembered)


def tokenized(documents: DataFrame, definition: str, end_id: int = END_ID, remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """(doc_id, part, before, ids): each document's ids, closed by ``end_id``, and the ids before it in its partition."""
    closing = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, before = word_tokenizer(definition, remembered), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = [x + closing for x in tokenizer.encode(batch.column("text").to_pylist())]
            ends = before + np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)
            starts = np.concatenate(([before], ends[:-1]))
            before = int(ends[-1])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "part": pa.array([part] * len(ids), pa.int32()),
                                   "before": starts, "ids": pa.array(ids, pa.binary())})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        encode, "doc_id long, part int, before long, ids binary")


def pack(documents: DataFrame, definition: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID,
         remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Every document's pieces: (doc_id, start, length, doc_tokens, sequence_id, offset, ids).

    ``definition`` is the tokenizer's JSON. ``start`` counts the document's ids
    before the piece, ``offset`` the sequence's; ``ids`` are little-endian
    unsigned 32-bit. Null and empty texts are their end id alone. Rows that
    repeat an id are packed once each; an empty table gives no pieces; columns
    other than doc_id and text are not read. With fewer ``remembered`` words a
    worker needs less memory and more time.
    """
    tokens = materialize(tokenized(documents, definition, end_id, remembered), "tokens")
    totals = tokens.groupBy("part").agg(F.sum(F.length("ids") / 4).cast("long").alias("total"))
    # One row per input partition. Written first, so that Spark knows how small
    # it is and need not shuffle the ids for the join below.
    places = materialize(totals.select("part", F.coalesce(F.sum("total").over(
        W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("base")), "places")
    first = F.col("base") + F.col("before")
    n_ids = (F.length("ids") / 4).cast("long")
    cut = (tokens.join(places, "part").select("doc_id", "ids", first.alias("first"), n_ids.alias("doc_tokens"))
           .withColumn("sequence_id", F.explode(F.sequence(
               F.expr(f"first div {length}"), F.expr(f"(first + doc_tokens - 1) div {length}")))))
    start = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("first"))
    end = F.least("doc_tokens", (F.col("sequence_id") + 1) * length - F.col("first"))
    return (cut.withColumn("start", start).withColumn("length", end - F.col("start"))
            .select("doc_id", "start", "length", "doc_tokens", "sequence_id",
                    (F.col("first") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
                    F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids")))


def read_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's text; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences, with a checksum of each piece's ids."""
    return pack(read_table(spark, folder, "documents"), read_definition()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
