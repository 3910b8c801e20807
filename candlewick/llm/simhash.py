"""Near duplicates by SimHash: 64-bit fingerprints, linked through BK-trees.

Every text gets a fingerprint of its word shingles, and fingerprints that
differ in few bits are linked. Two fingerprints within the radius agree on at
least one of ``radius + 1`` groups of bits, so they meet in the shard of that
group's value. Each shard has a BK-tree: a node's children are keyed by their
Hamming distance to it, and a search follows only edges within the radius.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.components import components, local_components, whole_groups
from candlewick.llm.text_arrays import slices
from candlewick.session import materialize, read_table

SHINGLE = 3
RADIUS = 3
SEED = 42
BITS = 64
#: Fingerprints of a shard; a larger one is split by more of its bits.
SHARD = 1024
#: Bits left free in the smallest shards, which can hold 2 to this power fingerprints.
FREE_BITS = 12
PIECE_BYTES = 1 << 20
PAIRS = 1 << 21
BLANK = re.compile(rb"[\x20\x09-\x0D]")


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in pieces of about a megabyte that end between words."""
    start = 0
    while start < len(text):
        blank = BLANK.search(text, start + PIECE_BYTES)
        end = blank.start() if blank else len(text)
        yield text[start:end]
        start = end


def fingerprint(text: bytes, size: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text: a bit is set if more than half of the shingles' hashes have it set.

    Words are what stands between blanks, A-Z lower-cased. A text of fewer
    words than ``size`` is one shingle; a text without words gives 0.
    """
    ones, n, words = np.zeros(BITS, np.int64), 0, []
    for piece in _pieces(text):
        words = words[max(0, len(words) - size + 1):] + piece.lower().split()
        shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
        n += len(hashes)
    if not n:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(documents: DataFrame, size: int = SHINGLE) -> DataFrame:
    """(doc_id, bits): every text's fingerprint as a signed 64-bit number; null counts as empty."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.large_binary())
            bits = np.array([fingerprint(text.as_py() or b"", size) for text in texts], np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "bits": bits.view(np.int64)})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        sign, "doc_id long, bits long")


class BkForest:
    """A BK-tree for each group of fingerprints, all in the same arrays.

    ``group`` numbers the groups from 0 and is sorted; fingerprints of a group
    are distinct. The first one of a group is its tree's root.
    """

    def __init__(self, bits: np.ndarray, group: np.ndarray):
        self.bits, self.group = bits, group
        self.roots = np.flatnonzero(np.diff(group, prepend=-1))
        slot = np.full(len(bits), -1)  # parent and distance under which a node hangs
        waiting = np.setdiff1d(np.arange(len(bits)), self.roots, assume_unique=True)
        parent = self.roots[group[waiting]]
        while len(waiting):
            place = parent * (BITS + 1) + np.bitwise_count(bits[waiting] ^ bits[parent])
            taken, first, which = np.unique(place, return_index=True, return_inverse=True)
            slot[waiting[first]] = taken
            left = np.ones(len(waiting), bool)
            left[first] = False
            waiting, parent = waiting[left], waiting[first][which[left]]
        self.children = np.argsort(slot, kind="stable")[len(self.roots):]
        sizes = np.bincount(slot[self.children], minlength=len(bits) * (BITS + 1))
        self.starts = np.concatenate(([0], np.cumsum(sizes)))

    def within(self, asked: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (asked node, other node of its tree) that differ in at most ``radius`` bits."""
        query, node, found = asked, self.roots[self.group[asked]], []
        while len(query):
            distance = np.bitwise_count(self.bits[query] ^ self.bits[node]).astype(np.int64)
            hit = (distance <= radius) & (query != node)
            found.append((query[hit], node[hit]))
            edges = node * (BITS + 1)
            first = self.starts[edges + np.maximum(distance - radius, 0)]
            n = self.starts[edges + np.minimum(distance + radius, BITS) + 1] - first
            query = np.repeat(query, n)
            node = self.children[np.repeat(first - np.cumsum(n) + n, n) + np.arange(len(query))]
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _split(mask: int, parts: int) -> list[int]:
    """The mask joined with each of ``parts`` groups of its free bits."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    cuts = [len(free) * k // parts for k in range(parts + 1)]
    return [mask | sum(1 << bit for bit in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _shards(distinct: DataFrame, radius: int, limit: int) -> DataFrame:
    """(shard, bits): every two fingerprints within the radius share a shard, and shards are of bounded size.

    A shard of more than ``limit`` fingerprints is split: what its members
    may still differ in is cut into groups of bits again, and two members
    within the radius agree on one of these, too.
    """
    signed = lambda masks: [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    finer, found = {0: _split(0, radius + 1)}, []
    dealt = distinct.select("bits", F.explode(F.array(*map(F.lit, signed(finer[0])))).alias("mask"))
    while True:
        dealt = dealt.withColumn("shard", F.xxhash64("mask", F.col("bits").bitwiseAND(F.col("mask"))))
        masks = sorted({mask for to in finer.values() for mask in to})
        if BITS - min(mask.bit_count() for mask in masks) <= FREE_BITS:
            found.append(dealt)
            break
        large = materialize(dealt.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > limit).select("shard"), "large-shards")
        if large.isEmpty():
            found.append(dealt)
            break
        found.append(dealt.join(large, "shard", "left_anti"))
        rest = materialize(dealt.join(large, "shard", "left_semi").select("bits", "mask"), "split-shards")
        finer = {mask: _split(mask, radius + 1) for mask in masks}
        table = distinct.sparkSession.createDataFrame(list(zip(signed(finer), map(signed, finer.values()))), "mask long, finer array<long>")
        dealt = rest.join(F.broadcast(table), "mask").select("bits", F.explode("finer").alias("mask"))  # at most 4^5 masks
    shards = found[0].select("shard", "bits")
    for more in found[1:]:
        shards = shards.union(more.select("shard", "bits"))
    return shards


def near_links(distinct: DataFrame, radius: int = RADIUS, limit: int = SHARD) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints (bits) which differ in at most ``radius`` bits.

    Of each shard only a link from each member to its component's first goes on.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard"):
            shard, bits = table.column("shard").to_numpy(), table.column("bits").to_numpy()
            group = np.cumsum(np.diff(shard, prepend=shard[:1]) != 0)
            forest = BkForest(bits.view(np.uint64), group)
            asked = np.flatnonzero(np.bincount(group)[group] > 1)
            step = max(1, PAIRS // int(np.bincount(group).max()))
            root = np.arange(len(bits))
            for k in range(0, len(asked), step):
                a, b = forest.within(asked[k:k + step], radius)
                known = np.flatnonzero(root != np.arange(len(bits)))
                root = local_components(len(bits), np.concatenate((a, known)), np.concatenate((b, root[known])))
            joined = np.flatnonzero(root != np.arange(len(bits)))
            yield pa.record_batch({"a": bits[joined], "b": bits[root[joined]]})

    return _shards(distinct, radius, limit).repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "a long, b long")


def linked_documents(documents: DataFrame, radius: int = RADIUS, size: int = SHINGLE) -> DataFrame:
    """(doc_id, bits, component_id) for every document.

    ``component_id`` is the smallest doc_id that links of at most ``radius``
    differing bits reach. Null, empty and blank texts have the fingerprint 0
    and are linked like others. Rows that repeat an id or a text are reported
    each; rows without an id never name a component. An empty table gives no
    rows; columns other than doc_id and text are not read.
    """
    signed = materialize(fingerprints(documents, size), "fingerprints")
    distinct = materialize(signed.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(near_links(distinct.select("bits"), radius)).withColumnRenamed("id", "bits")
    reached = materialize(distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits")), "reached")
    smallest = reached.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return signed.join(reached.join(smallest, "root").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their fingerprint in hex and their component of near duplicates."""
    return linked_documents(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
