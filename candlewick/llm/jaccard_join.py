"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Texts with equal n-gram sets are one class. Classes are split on chosen paths:
in every run a set follows some of its sampled tokens (minimum hashes), so that
similar sets meet in a bucket; buckets that stay large are split again. Enough
runs are made for the target recall. Buckets are compared by signature, which
joins likely partners to clusters, and within a cluster all pairs are compared
exactly, so links are only lost between clusters that no run has joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.components import components, local_components, whole_groups
from candlewick.llm.text_arrays import SpanHasher, flat_bytes, lower_ascii, mixed, slices, word_spans
from candlewick.session import materialize, read_table

NGRAM, SIMILARITY, RECALL = 5, 0.8, 0.999
SAMPLED = 64  # minimum hashes of a set
LEVELS = 2  # times that a path is continued
LEAF = 256  # sets of a bucket that is not split again
# Signatures and sets that are compared at once; larger groups meet block by block.
SIGNATURE_BLOCK, SET_BLOCK = 2048, 256
SLACK = 0.2  # four standard deviations of a signature's estimate
ODDS = mixed(np.arange(1000, 1000 + SAMPLED, dtype=np.uint64)) | np.uint64(1)
COLUMNS = 4096


def ngram_sets(column: pa.Array, n: int = NGRAM) -> list[np.ndarray]:
    """Every text's sorted distinct n-gram hashes; a text of fewer words has one, a wordless text none."""
    data, offsets = flat_bytes(column)
    data = lower_ascii(data)
    starts, ends, text = word_spans(data, offsets)
    words = SpanHasher(data)(starts, ends)
    grams = words.copy()
    full = np.ones(len(words), bool)
    for k in range(1, n):
        same = np.zeros(len(words), bool)
        same[:-k] = text[k:] == text[:-k]
        following = np.zeros(len(words), np.uint64)
        following[:-k] = words[k:]
        grams = mixed(grams + np.where(same, following, 0).astype(np.uint64) * np.uint64(2 * k + 1))
        full &= same
    first = np.ones(len(words), bool)
    first[1:] = text[1:] != text[:-1]
    chosen = full | first & ~full
    bounds = np.searchsorted(text[chosen], np.arange(len(column) + 1))
    grams = grams[chosen]
    return [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def set_signatures(documents: DataFrame, n: int) -> DataFrame:
    """(id, size, key, signature) per document; equal sets have equal keys."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = ngram_sets(batch.column("text"), n)
            sizes = np.array([len(s) for s in sets])
            worded = np.flatnonzero(sizes)
            signature = np.zeros((len(sets), SAMPLED), np.uint16)
            keys = np.zeros((len(sets), 2), np.uint64)
            if len(worded):
                grams = np.concatenate([sets[i] for i in worded])
                at = np.concatenate(([0], np.cumsum(sizes[worded])[:-1]))
                for k, odd in enumerate(ODDS):
                    signature[worded, k] = mixed(np.minimum.reduceat(grams * odd, at)).astype(np.uint16)
                keys[worded, 0] = np.add.reduceat(mixed(grams), at)
                keys[worded, 1] = np.add.reduceat(mixed(grams ^ ODDS[0]), at)
            yield pa.record_batch({"id": batch.column("id"), "size": pa.array(sizes, pa.int32()),
                                   "key": pa.array([k.tobytes() for k in keys], pa.binary()),
                                   "signature": pa.array([s.tobytes() for s in signature], pa.binary())})

    return documents.mapInArrow(sign, "id long, size int, key binary, signature binary")


def _runs(similarity: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with the chance ``recall``."""
    meet = 1.0
    for _ in range(LEVELS):
        meet = 1 - math.exp(-meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _follow(sets: DataFrame, similarity: float) -> DataFrame:
    """(path, id) of the next buckets from rows (path, id, signature).

    At a path, each sampled token is followed with the same small chance, drawn
    from the path and the token's place, so similar sets make the same choices.
    """
    limit = np.uint64(int(2 ** 64 / (similarity * SAMPLED)))
    places = mixed(np.arange(1, SAMPLED + 1, dtype=np.uint64))

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path = batch.column("path").to_numpy().view(np.uint64)
            signature = np.frombuffer(
                b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, SAMPLED)
            step = mixed(path[:, None] ^ places[None, :])
            row, place = np.nonzero(step < limit)
            to = mixed(step[row, place] + signature[row, place].astype(np.uint64))
            yield pa.record_batch({"path": to.view(np.int64), "id": batch.column("id").to_numpy()[row]})

    return sets.select("path", "id", "signature").mapInArrow(follow, "path long, id long")


def _in_blocks(members: DataFrame, group: str, size: int) -> DataFrame:
    """Deal each group's members into pairs of blocks, so that every two members meet.

    Adds ``block`` (a key for each pair of blocks) and ``side``: 0 and 1 for the
    two blocks, 2 where a block meets itself. Expects ``n``, the group's size.
    """
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = members.withColumn("blocks", F.ceil(F.col("n") / size)).withColumn("own", own).withColumn("other", other)
    return dealt.withColumn("block", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))).withColumn(
        "side", F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int"))
    ).drop("blocks", "own", "other", "n")


def _likely_links(members: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join the members of a block whose signatures agree enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            block, ids, side = (table.column(c).to_numpy() for c in ("block", "id", "side"))
            signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, SAMPLED)
            found = [np.zeros((2, 0), np.int64)]
            for k in range(1, len(ids)):
                a = np.flatnonzero(block[:-k] == block[k:])
                if not len(a):
                    break
                a = a[(side[a] == 2) | (side[a] != side[a + k])]
                a = a[(signature[a] == signature[a + k]).mean(axis=1) >= similarity - SLACK]
                found.append(np.stack((a, a + k)))
            root = local_components(len(ids), *np.concatenate(found, axis=1))
            joined = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.record_batch({"a": ids[joined], "b": ids[root[joined]]})

    return members.repartition("block").sortWithinPartitions("block").select("block", "id", "side", "signature").mapInArrow(
        compare, "a long, b long")


def _agreeing(sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets with at least this Jaccard similarity, by exact intersection."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    gram = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(gram, kind="stable")
    gram, owner = gram[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(gram[-1]) + 1, COLUMNS):
        a, b = np.searchsorted(gram, (first, first + COLUMNS))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[a:b], gram[a:b] - first] = 1
        shared += holds @ holds.T
    either = sizes[:, None] + sizes[None, :] - shared
    return np.nonzero(np.triu(shared >= similarity * either - 1e-3, 1))


def _exact_links(members: DataFrame, n: int, similarity: float) -> DataFrame:
    """(a, b, links): for each member of a block its number of links there, and a link towards its component."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({"id": batch.column("id"), "cluster": batch.column("cluster"), "n": batch.column("n"),
                                   "grams": pa.array([s.tobytes() for s in ngram_sets(batch.column("text"), n)], pa.binary())})

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            block, ids, side = (table.column(c).to_numpy() for c in ("block", "id", "side"))
            grams = table.column("grams")
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
            for first, end in zip(cuts, cuts[1:]):
                own, turn = ids[first:end], side[first:end]
                a, b = _agreeing([np.frombuffer(g.as_py(), np.uint64) for g in grams[first:end]], similarity)
                meet = (turn[a] == 2) | (turn[a] != turn[b])
                a, b = a[meet], b[meet]
                links = np.bincount(np.concatenate((a, b)), minlength=len(own))
                root, linked = local_components(len(own), a, b), np.flatnonzero(links)
                yield pa.record_batch({"a": own[linked], "b": own[root[linked]], "links": links[linked]})

    sets = members.select("id", "cluster", "n", "text").mapInArrow(gather, "id long, cluster long, n long, grams binary")
    return (_in_blocks(sets, "cluster", SET_BLOCK).repartition("block").sortWithinPartitions("block")
            .select("block", "id", "side", "grams").mapInArrow(compare, "a long, b long, links long"))


def similar_documents(documents: DataFrame, n: int = NGRAM, similarity: float = SIMILARITY,
                      recall: float = RECALL) -> DataFrame:
    """(doc_id, class_id, links) for every document.

    ``class_id`` is the smallest doc_id among the documents that links or equal
    n-gram sets connect with this one; ``links`` counts the different texts that
    are similar to it, copies once. Words are runs of letters and digits, A-Z
    lower-cased. Null, empty and wordless texts are alone in their class, and a
    text of fewer than n words is one n-gram. Ids are taken to be unique; other
    columns are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    signed = materialize(set_signatures(texts, n), "signatures")
    classes = materialize(signed.filter("size > 0").groupBy("key").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature")), "classes")
    signatures = classes.select("id", "signature")

    roots = F.explode(F.array(*[F.lit(int(r)) for r in mixed(np.arange(1, _runs(similarity, recall) + 1, dtype=np.uint64)).view(np.int64)]))
    buckets, found = signatures.withColumn("path", roots), []
    for level in range(LEVELS):
        paths = materialize(_follow(buckets, similarity), "paths")
        sized = paths.join(paths.groupBy("path").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "path")
        last = level == LEVELS - 1
        found.append(sized if last else sized.filter(F.col("n") <= LEAF))
        if not last:
            buckets = sized.filter(F.col("n") > LEAF).join(signatures, "id")
    met = found[0]
    for more in found[1:]:
        met = met.unionByName(more)
    likely = _likely_links(_in_blocks(met, "path", SIGNATURE_BLOCK).join(signatures, "id"), similarity)

    clusters = components(likely).withColumnRenamed("root", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    members = materialize(clusters.join(sizes, "cluster"), "clusters")
    exact = materialize(_exact_links(texts.join(members, "id"), n, similarity), "exact-links")
    links = exact.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    joined = components(exact.select("a", "b"))
    grouped = classes.select("key", "id").join(joined, "id", "left").join(links, "id", "left")
    grouped = materialize(grouped.select("key", F.coalesce("root", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")), "groups")
    alone = signed.filter("size = 0").select(F.col("id").alias("doc_id"), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("links"))
    return signed.filter("size > 0").select("id", "key").join(grouped, "key").select(
        F.col("id").alias("doc_id"), "class_id", "links").unionByName(alone)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their class of near duplicates and number of links."""
    return similar_documents(read_table(spark, folder, "documents"))
