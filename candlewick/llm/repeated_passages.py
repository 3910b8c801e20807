"""Removing passages that an earlier document already holds, byte by byte.

Every 50-byte window of a text is assigned to one of the short strings in it,
the one with the smallest hash. Equal windows thus get equal anchors wherever
they stand, and neighbouring windows mostly share theirs. Anchors that only one
document has are settled at once; the windows of the others are compared.

The copies of a very common anchor are compared in pieces. Each piece is told
the smallest owner that any piece has for its windows, so that results are the
same and no task holds all copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.components import whole_groups
from candlewick.llm.text_arrays import SpanHasher, flat_bytes, mixed, slices
from candlewick.session import freed_shuffles, materialize, read_table

WINDOW, ANCHOR = 50, 16  # bytes
#: Size of the filter of shared anchors that every task gets (2^27 bits are 16 MB).
#: It only saves work: a fuller filter lets more unshared anchors through to the
#: exact comparison. Some 10 bits for each repeated anchor are enough.
FILTER_BITS = 27
#: Bits of an anchor that tell whether it is shared or common. Two anchors that agree in them only cost work.
TOLD_BITS = 40
NO_ID = 2 ** 63 - 1
#: Windows of one anchor that are compared in one piece, about.
PIECE_WINDOWS = 1 << 20
#: Windows are counted in steps of so many, rounded up: nearly always one, which takes no room in a shuffle.
COUNTED_WINDOWS = 64
#: Copies are dealt to pieces by blocks of 2^12 ids, as neighbouring documents share what they send.
ID_BLOCK = 12


class Runs:
    """The runs of windows with one anchor in a batch of texts: anchor, text number, first and end byte."""

    def __init__(self, column: pa.Array):
        self.data, offsets = flat_bytes(column)
        n = max(0, len(self.data) - WINDOW + 1)
        starts = np.arange(max(0, len(self.data) - ANCHOR + 1))
        least = SpanHasher(self.data)(starts, starts + ANCHOR)
        width, wanted = 1, WINDOW - ANCHOR + 1
        while 2 * width <= wanted and len(least) > width:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        rest = wanted - width
        least = (np.minimum(least[:-rest], least[rest:]) if rest else least)[:n] if n else least[:0]
        text = np.searchsorted(offsets, np.arange(n), side="right") - 1
        whole = np.flatnonzero(np.arange(n) + WINDOW <= offsets[text + 1])
        least, text = least[whole], text[whole]
        new = np.ones(len(whole), bool)
        new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
        head = np.flatnonzero(new)
        last = np.concatenate((head[1:], [len(whole)]))[: len(head)] - 1
        self.anchor, self.text = least[head].view(np.int64), text[head]
        self.first, self.end = whole[head], whole[last] + WINDOW
        self.offset = self.first - offsets[self.text]


class SharedAnchors:
    """A filter (bits in 64-bit words) of the anchors of at least two documents, and the pieces of common ones."""

    def __init__(self, bits: np.ndarray, common: np.ndarray, pieces: np.ndarray):
        self.bits, self.common, self.pieces = bits, common, pieces

    def holds(self, anchor: np.ndarray) -> np.ndarray:
        place = anchor & (2 ** FILTER_BITS - 1)
        return (self.bits[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def groups(self, anchor: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each document's runs are compared under, and whether that is a piece of a common anchor."""
        if not len(self.common):
            return anchor, np.zeros(len(anchor), bool)
        told = anchor & (2 ** TOLD_BITS - 1)
        place = np.minimum(np.searchsorted(self.common, told), len(self.common) - 1)
        split = self.common[place] == told
        piece = mixed((ids >> ID_BLOCK).view(np.uint64)) % self.pieces[place].astype(np.uint64)
        return np.where(split, mixed(mixed(anchor.view(np.uint64)) + piece).view(np.int64), anchor), split


def _shared_anchors(texts: DataFrame) -> SharedAnchors:
    """The anchors of at least two documents."""

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, ids = Runs(batch.column("text")), batch.column("id").to_numpy()
            order = np.lexsort((ids[runs.text], runs.anchor))
            anchor, owner = runs.anchor[order], ids[runs.text][order]
            edge = np.ones(len(anchor) + 1, bool)
            edge[1:-1] = anchor[1:] != anchor[:-1]
            first = np.flatnonzero(edge[:-1])
            windows = np.zeros(len(anchor), np.int64)
            if len(first):
                windows[first] = -(-np.add.reduceat((runs.end - runs.first - WINDOW + 1)[order], first) // COUNTED_WINDOWS)
            # The smallest and, if another, the largest id tell all that is needed.
            kept = edge[:-1].copy()
            kept[edge[1:]] |= owner[first] != owner[np.flatnonzero(edge[1:])]
            yield pa.record_batch({"anchor": anchor[kept] & (2 ** TOLD_BITS - 1), "id": owner[kept], "windows": windows[kept]})

    found = texts.mapInArrow(anchors, "anchor long, id long, windows long").repartition("anchor")
    shared = found.groupBy("anchor").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), (F.sum("windows") * COUNTED_WINDOWS).alias("windows")).filter("low < high")
    place = F.col("anchor").bitwiseAND(F.lit(2 ** FILTER_BITS - 1))
    bit = F.struct(F.shiftright(place, 6).cast("int").alias("word"), F.lit(None).cast("long").alias("common"),
                   F.expr("shiftleft(1L, cast(anchor & 63 as int))").alias("bits"))
    common = F.struct(F.lit(-1).alias("word"), F.col("anchor").alias("common"), F.col("windows").alias("bits"))
    rows = shared.select(F.inline(F.when(F.col("windows") > PIECE_WINDOWS, F.array(bit, common)).otherwise(F.array(bit))))
    table = rows.groupBy("word", "common").agg(F.bit_or("bits").alias("bits")).toArrow()
    word, value = table.column("word").to_numpy(), table.column("bits").to_numpy()
    bits = np.zeros(2 ** FILTER_BITS // 64, np.int64)
    bits[word[word >= 0]] = value[word >= 0]
    anchor = table.column("common").drop_null().to_numpy()
    order = np.argsort(anchor)
    return SharedAnchors(bits.view(np.uint64), anchor[order], 1 + value[word < 0][order] // PIECE_WINDOWS)


def _portions(runs: pa.Table) -> Iterator[pa.Table]:
    """Whole groups in tables of about ``PIECE_WINDOWS`` windows, counted for every copy."""
    copies = pc.list_value_length(runs.column("ids")).to_numpy()
    windows = copies * (pc.binary_length(runs.column("run")).to_numpy() - WINDOW + 1).astype(np.int64)
    anchor = runs.column("anchor").to_numpy()
    first = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1))
    before = (np.cumsum(windows) - windows)[first]
    cuts = [0, *first[1:][np.diff(before // PIECE_WINDOWS) > 0].tolist(), len(anchor)]
    for start, end in zip(cuts, cuts[1:]):
        yield runs.slice(start, end - start)


def _repeats(runs: pa.Table) -> pa.RecordBatch:
    """(id, start, end) of the bytes covered by windows that a smaller id has.

    All runs of an anchor are at hand, or those of a piece and its windows' smallest owners.
    """
    data, offsets = flat_bytes(runs.column("run").combine_chunks())
    owners, places = runs.column("ids").combine_chunks(), runs.column("starts").combine_chunks()
    ids, starts = owners.flatten().to_numpy(), places.flatten().to_numpy()
    held = np.diff(owners.offsets.to_numpy())  # documents that have the run
    counts = np.diff(offsets) - WINDOW + 1
    first_window = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(first_window[-1]) - np.repeat(first_window[:-1] - offsets[:-1], counts)
    window = SpanHasher(data)(at, at + WINDOW)
    least = np.minimum.reduceat(ids, np.concatenate(([0], np.cumsum(held)[:-1])))
    distinct, which = np.unique(window, return_inverse=True)
    earliest = np.full(len(distinct), NO_ID)
    np.minimum.at(earliest, which, np.repeat(least, counts))
    earliest = earliest[which]
    # Every document's copy of a run against the earliest owners of its windows.
    run = np.repeat(np.arange(len(held)), held)
    size = counts[run]
    begin = np.concatenate(([0], np.cumsum(size)))
    copy = np.repeat(np.arange(len(run)), size)
    within = np.arange(begin[-1]) - begin[copy]
    taken = earliest[first_window[run[copy]] + within] < ids[copy]
    edge = np.diff(np.concatenate(([0], np.where(taken, copy + 1, 0), [0])))
    turn = np.flatnonzero(edge)
    a, b = turn[:-1], turn[1:]
    a, b = a[taken[a]], b[taken[a]]
    return pa.record_batch({"id": ids[copy[a]], "start": starts[copy[a]] + within[a],
                            "end": starts[copy[a]] + within[b - 1] + WINDOW})


def _smallest_owners(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """For each piece of a common anchor, its windows that other pieces have too, as runs of their smallest owners."""

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, ids = Runs(batch.column("text")), batch.column("id").to_numpy()
            group, split = shared.value.groups(runs.anchor, ids[runs.text])
            size = (runs.end - runs.first - WINDOW + 1)[split]
            run = np.repeat(np.flatnonzero(split), size)
            at = runs.first[run] + np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size)
            window, piece, owner = SpanHasher(runs.data)(at, at + WINDOW).view(np.int64), group[run], ids[runs.text[run]]
            order = np.lexsort((owner, piece, window))
            window, piece = window[order], piece[order]
            new = np.ones(len(order), bool)
            new[1:] = (window[1:] != window[:-1]) | (piece[1:] != piece[:-1])
            at = at[order[new]]
            raw = runs.data.tobytes()
            yield pa.record_batch({"window": window[new], "piece": piece[new], "id": owner[order[new]],
                                   "run": pa.array([raw[a:a + WINDOW] for a in at.tolist()], pa.binary())})

    found = texts.mapInArrow(windows, "window long, piece long, id long, run binary").groupBy("window").agg(
        F.min("id").alias("id"), F.first("run").alias("run"), F.collect_set("piece").alias("pieces")).filter(F.size("pieces") > 1)
    return found.select(F.explode("pieces").alias("anchor"), "run", F.array("id").alias("ids"),
                        F.array(F.lit(0).cast("long")).alias("starts"))


def shared_runs(texts: DataFrame) -> DataFrame:
    """(anchor, run, ids, starts): the runs of texts (id, text) that must be compared, those under one anchor together."""
    shared = texts.sparkSession.sparkContext.broadcast(_shared_anchors(texts))

    def runs_of_shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, ids = Runs(batch.column("text")), batch.column("id").to_numpy()
            hit = np.flatnonzero(shared.value.holds(runs.anchor))
            group, split = shared.value.groups(runs.anchor[hit], ids[runs.text[hit]])
            # Equal runs of a batch travel once, with all their owners; those of a common anchor once for each piece.
            raw, copies = runs.data.tobytes(), {}
            pieces = np.where(split, group, 0)
            for k, (first, end, piece) in enumerate(zip(runs.first[hit].tolist(), runs.end[hit].tolist(), pieces.tolist())):
                copies.setdefault((raw[first:end], piece), []).append(k)
            order = np.fromiter((k for ks in copies.values() for k in ks), np.int64, len(hit))
            ends = np.cumsum([0, *map(len, copies.values())], dtype=np.int32)
            yield pa.record_batch({
                "anchor": group[order[ends[:-1]]], "run": pa.array([run for run, _ in copies], pa.binary()),
                "ids": pa.ListArray.from_arrays(ends, ids[runs.text[hit[order]]]),
                "starts": pa.ListArray.from_arrays(ends, runs.offset[hit[order]])})

    runs = texts.mapInArrow(runs_of_shared, "anchor long, run binary, ids array<long>, starts array<long>")
    return runs.unionByName(_smallest_owners(texts, shared)) if len(shared.value.common) else runs


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, spans): the byte ranges of a document that windows of documents with smaller ids cover.

    Spans are sorted and may touch or overlap. Documents without any are left out.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"),
                             F.col("text").cast("string").alias("text")).filter("id is not null")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            yield from map(_repeats, _portions(table))

    with freed_shuffles(documents.sparkSession):  # anchors and runs are each larger than the texts
        found = shared_runs(texts).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "id long, start long, end long")
        return materialize(found.groupBy(F.col("id").alias("doc_id")).agg(
            F.sort_array(F.collect_list(F.struct(
                F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end")))).alias("spans")), "spans")


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept): each document's removed spans, merged, and its remaining bytes.

    A byte goes if a 50-byte string over it also starts in a document with a
    smaller id, judged on the texts as they came. Null texts are empty. Rows
    that share an id don't take from one another; rows without an id stay whole.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                merged: list[list[int]] = []
                for s in spans or ():
                    if merged and s["start"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], s["end"])
                    else:
                        merged.append([s["start"], s["end"]])
                text = text or b""
                borders = [0, *(x for pair in merged for x in pair), len(text)]
                sizes.append(len(text))
                removed.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()),
                                   "removed": pa.array(removed, pa.list_(span)), "kept": pa.array(kept, pa.binary())})

    return texts.join(repeated_spans(documents), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier documents hold, and a digest of what remains."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
