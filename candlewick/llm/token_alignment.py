"""Aligning two tokenizers' tokens of the same texts by diagonal run skipping.

Both tokenizers cover the same bytes, so a text's tokens are two arrays of end
offsets. Where they agree one-to-one, the arrays run along one diagonal (a
constant index shift), and exponentially growing probes skip the whole run.
Where they differ, the tokens up to the next common end form a group, which is
resolved token by token and sets the shift of the next run.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.text_arrays import slices
from candlewick.session import materialize, read_table

PIECE_CHARS = 1 << 20
#: Links of a block of documents that look up their pairs' counts together.
BLOCK_LINKS = 2_000_000
# Neither tokenizer joins a letter and a following blank, so long texts can be cut here.
BETWEEN_WORDS = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")
# How the byte-level tokenizer splits text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def uneven_links(first: list[int], second: list[int]) -> tuple[list[int], list[int]]:
    """Align two lists of token ends that close with the same offset.

    Returns the index pairs of overlapping tokens, in order, of all groups but
    those of one token each; these pair up by themselves, in order.
    """
    i, j, n, links_i, links_j, run = 0, 0, len(first), [], [], 0
    while i < n:
        a, b = first[i], second[j]
        if a == b:
            i, j, run = i + 1, j + 1, run + 1
            if run == 4:  # the start of a longer run, perhaps
                run, step = 0, 4
                while i < n and first[i:i + step] == second[j:j + step]:
                    i, j, step = i + step, j + step, 2 * step
                while step > 4 and i < n:
                    step //= 2
                    if first[i:i + step] == second[j:j + step]:
                        i, j = i + step, j + step
            continue
        run = 0
        while a != b:
            links_i.append(i)
            links_j.append(j)
            if a < b:
                i += 1
                a = first[i]
            else:
                j += 1
                b = second[j]
        links_i.append(i)
        links_j.append(j)
        i, j = i + 1, j + 1
    return links_i, links_j


def _byte_alphabet() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: itself if it is visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level BPE tokenizer (its JSON) and a sentence-piece model (its bytes)."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken
        definition, letters = json.loads(byte_level), _byte_alphabet()
        special = {token["id"] for token in definition["added_tokens"]}
        # Merged in the order of their ids, this vocabulary gives the ids of the definition's own library, sooner.
        ranks = {bytes(letters[c] for c in token): i for token, i in definition["model"]["vocab"].items() if i not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        pieces_bytes = [bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.bytes = pa.array(pieces_bytes, pa.binary())
        self.sizes = [np.zeros(max(ranks.values()) + 1, np.int64), np.array(list(map(len, pieces_bytes)))]
        self.sizes[0][list(ranks.values())] = list(map(len, ranks))
        self.codes = len(names)
        self.numbers = pa.array([f"{n}{mark}" for n in range(max(map(len, self.sizes))) for mark in ",|;"])

    def align(self, texts: list[str]) -> list[tuple[int, int, int, np.ndarray, memoryview] | None]:
        """For each text the tokens of both sides, groups, each link's pair code and the groups in writing.

        None where the second side changes the text. The texts are aligned in
        one row: both sides end with each of them, so no group crosses texts.
        """
        if not texts:
            return []
        both = [self.first.encode_ordinary(" " + text) for text in texts], self.second.encode(texts, num_threads=1)
        bounds = [np.cumsum([0, *map(len, side)]) for side in both]
        ids = [np.fromiter(chain.from_iterable(side), np.int32, bound[-1]) for side, bound in zip(both, bounds)]
        given = [b" " + text.encode() for text in texts]
        back = self.bytes.take(pa.array(ids[1])).buffers()[2]  # byte-level tokens always join to the text
        if back != b"".join(given):
            cuts = np.concatenate(([0], np.cumsum(self.sizes[1][ids[1]])))[bounds[1]].tolist()
            kept = [back[x:y].to_pybytes() == text for x, y, text in zip(cuts, cuts[1:], given)]
            found = iter(self.align([text for text, same in zip(texts, kept) if same]))
            return [next(found) if same else None for same in kept]

        links = [np.array(x, np.int64) for x in uneven_links(*(np.cumsum(size[own]).tolist() for size, own in zip(self.sizes, ids)))]
        n = np.bincount(links[0], minlength=len(ids[0]))  # links of each token of the first side
        alone = [n == 0, np.ones(len(ids[1]), bool)]
        n[alone[0]], alone[1][links[1]] = 1, False
        even = np.repeat(alone[0], n)
        partner = np.empty(len(even), np.int32)
        partner[even], partner[~even] = ids[1][alone[1]], ids[1][links[1]]
        codes = np.repeat(ids[0], n).astype(np.int64) * self.codes + partner

        closes = []
        for own, link, other in zip(ids, links, links[::-1]):
            closes.append(np.ones(len(own), bool))
            closes[-1][link[:-1][other[1:] == other[:-1]]] = False  # the other side's token goes on
        written = self._written(ids, closes)
        starts = np.frombuffer(written.buffers()[1], np.int32)[bounds[0] + bounds[1]].tolist()
        group, link = (np.concatenate(([0], np.cumsum(x)))[bounds[0]].tolist() for x in (closes[0], n))
        sizes, text = [np.diff(bound).tolist() for bound in bounds], memoryview(written.buffers()[2])
        return [(sizes[0][k], sizes[1][k], group[k + 1] - group[k], codes[link[k]:link[k + 1]], text[starts[k]:starts[k + 1] - 1])
                for k in range(len(texts))]

    def _written(self, ids: list[np.ndarray], closes: list[np.ndarray]) -> pa.Array:
        """The groups as ``a1,a2|b1;a3|b2,b3;``, one value for each id and the mark behind it."""
        ends = [np.flatnonzero(closing) for closing in closes]
        sizes = np.empty((len(ends[0]), 2), np.int64)  # tokens of each group on each side
        for side, end in enumerate(ends):
            sizes[:, side] = end
            sizes[1:, side] -= end[:-1]
        sizes[0] += 1
        first = np.repeat(np.tile((True, False), len(sizes)), sizes.ravel())
        out = np.empty(len(first), np.int32)
        out[first] = ids[0] * 3 + closes[0]
        out[~first] = ids[1] * 3 + closes[1] * np.int32(2)
        return self.numbers.take(pa.array(out))


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    """One pair for all tasks that a Python worker runs."""
    return TokenizerPair(byte_level, pieces)


def _text_pieces(text: str) -> Iterator[str]:
    """The text in pieces of about a million characters, cut between words; the blank at a cut belongs to neither."""
    start = 0
    while True:
        cut = BETWEEN_WORDS.search(text, start + PIECE_CHARS)
        yield text[start: cut.start() if cut else len(text)]
        if not cut:
            return
        start = cut.end()


def align_texts(pair: TokenizerPair, texts: list[str | None]) -> list[tuple[int, int, int, np.ndarray, str]]:
    """What :meth:`TokenizerPair.align` finds for whole texts of any length, with a hash of the groups."""
    counts, codes = np.zeros((len(texts), 3), np.int64), [[np.zeros(0, np.int64)] for _ in texts]
    written, changed = [hashlib.sha256() for _ in texts], set()

    def add(pieces: list[tuple[int, str]]) -> None:
        for (row, _), found in zip(pieces, pair.align([piece for _, piece in pieces])):
            if found is None:
                changed.add(row)
                continue
            if len(codes[row]) > 1:
                written[row].update(b";")
            written[row].update(found[4])
            counts[row] += found[:3]
            codes[row].append(found[3])

    waiting, size = [], 0
    for row, text in enumerate(texts):
        for piece in _text_pieces(text) if text else ():
            waiting.append((row, piece))
            size += len(piece)
            if size >= PIECE_CHARS:
                add(waiting)
                waiting, size = [], 0
    add(waiting)
    return [(0, 0, 0, own[0], "") if row in changed or not text else (*n, np.concatenate(own), groups.hexdigest())
            for row, (text, n, own, groups) in enumerate(zip(texts, counts.tolist(), codes, written))]


DOCUMENTS = "doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>"


def _blocks(documents: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Blocks of aligned documents: their counts, the distinct pairs they link (codes, counts) and each link's place among these."""

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block, rows, links = tokenizer_pair(byte_level, pieces), TaskContext.get().partitionId() << 32, [], 0
        for batch in slices(batches):
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), align_texts(pair, batch.column("text").to_pylist())):
                rows.append((doc_id, *found))
                links += len(rows[-1][4])
                if links >= BLOCK_LINKS:
                    yield packed(block, rows)
                    block, rows, links = block + 1, [], 0
        if rows:
            yield packed(block, rows)

    def packed(block: int, rows: list[tuple]) -> pa.RecordBatch:
        ids, n_a, n_b, n_groups, codes, written = zip(*rows)
        linked = pa.array(np.concatenate(codes)).dictionary_encode()
        distinct, place = linked.dictionary, linked.indices.to_numpy()
        counts = np.bincount(place, minlength=len(distinct))
        place = place.astype("<u2" if len(distinct) <= 1 << 16 else "<u4")
        longs = [ids, n_a, n_b, n_groups, [len(x) for x in codes]]
        return pa.record_batch([pa.array([block]), *(pa.array([x], pa.list_(pa.int64())) for x in longs), pa.array([written], pa.list_(pa.string())),
                                *(pa.array([x], pa.list_(pa.int64())) for x in (distinct, counts)), pa.array([place.tobytes()], pa.binary())],
                               ["block", *(part.split()[0] for part in DOCUMENTS.split(", ")), "codes", "counts", "places"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        align, f"block long, {DOCUMENTS}, codes array<long>, counts array<long>, places binary")


def align_documents(documents: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every document.

    ``byte_level`` is the first tokenizer's JSON, ``pieces`` the second one's
    model; both see the text behind one blank. A group is a shortest stretch
    whose ends both share; a link is a pair of overlapping tokens. A pair of
    ids counts as often as links hold it in all documents: ``count_sum`` adds
    this up over a document's links, and ``n_best`` are those whose pair is
    the most frequent one of its second id, ties included. Null and empty texts, and
    texts that a tokenizer does not give back byte by byte, have no tokens:
    zeros and an empty hash. Rows that repeat an id are reported each; an
    empty table gives no rows; columns other than doc_id and text are not read.
    """
    blocks = materialize(_blocks(documents, byte_level, pieces), "aligned-blocks")
    size = len(tokenizer_pair(byte_level, pieces).sizes[1])
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("codes", "counts")).alias("place", "pair"))
    totals = pairs.groupBy("pair.codes").agg(F.sum("pair.counts").alias("total")).withColumn("b", F.col("codes") % size)
    totals = materialize(totals, "pair-counts")
    best = totals.groupBy("b").agg(F.max("total").alias("most"))
    known = totals.join(best, "b").select("codes", "total", (F.col("total") == F.col("most")).alias("best"))
    asked = pairs.select("block", "place", F.col("pair.codes").alias("codes")).join(known, "codes").select(
        F.col("block").alias("of_block"), "place", "total", "best")

    def settle(block: pa.Table, counts: pa.Table) -> pa.Table:
        row = {name: block.column(name)[0] for name in block.schema.names}
        total, best = np.zeros((2, counts.num_rows), np.int64)
        order = counts.column("place").to_numpy()
        total[order], best[order] = counts.column("total").to_numpy(), counts.column("best").to_numpy()
        places = np.frombuffer(row["places"].as_py(), "<u2" if len(total) <= 1 << 16 else "<u4")
        ends = np.cumsum(row["n_links"].values.to_numpy())
        added = lambda x: np.diff(np.concatenate(([0], np.cumsum(x[places])))[ends], prepend=0)
        return pa.table({**{name: row[name].values for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")},
                         "n_best": added(best), "count_sum": added(total), "groups_sha256": row["groups_sha256"].values})

    return blocks.drop("codes", "counts").groupBy("block").cogroup(asked.groupBy("of_block")).applyInArrow(
        settle, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def read_tokenizers(folder: str | None = None, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model") -> tuple[str, bytes]:
    """Both tokenizer files' contents; the folder defaults to the environment's TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_level), encoding="utf-8") as first, open(os.path.join(folder, pieces), "rb") as second:
        return first.read(), second.read()


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the alignment of their byte-level and sentence-piece tokens."""
    return align_documents(read_table(spark, folder, "documents"), *read_tokenizers())
