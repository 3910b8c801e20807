"""Exact top-k search by inner product over a bit-sliced index.

The index holds vectors in blocks. Each component is cut to a few levels, and
each bit of the levels is a bitmap over the block's rows. For a query, the
bitmaps are added with bitwise arithmetic, weighted by the query's own cut
components; the k-th largest sum is read from the highest slice downward. Rows
that the cut-off parts could still lift to it are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlewick.session import materialize, read_table

BLOCK_ROWS = 8192
LEVEL_BITS = 6  # bits kept of a component


def _planes(levels: np.ndarray, bits: int) -> np.ndarray:
    """Bitmaps (component, bit, word) of the levels (row, component)."""
    padded = np.zeros((-(-len(levels) // 64) * 64, levels.shape[1]), np.int64)
    padded[: len(levels)] = levels
    bit = (padded.T[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    return np.packbits(bit.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)


def _sum(stack: np.ndarray) -> np.ndarray:
    """Add the numbers (term, slice, word) row by row: carry-save, then one ripple."""
    while len(stack) > 2:
        n = len(stack) // 3 * 3
        a, b, c = stack[0:n:3], stack[1:n:3], stack[2:n:3]
        half = a ^ b
        carry = np.zeros_like(half)
        carry[:, 1:] = ((a & b) | (half & c))[:, :-1]
        stack = np.concatenate((half ^ c, carry, stack[n:]))
    if len(stack) == 1:
        return stack[0]
    total, carry = np.empty_like(stack[0]), np.zeros_like(stack[0, 0])
    for i, (a, b) in enumerate(zip(stack[0], stack[1])):
        half = a ^ b
        total[i], carry = half ^ carry, (a & b) | (half & carry)
    return total


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def _kth_largest(slices: np.ndarray, rows: np.ndarray, k: int) -> int:
    """The k-th largest number among ``rows`` (a bitmap), from the highest slice downward."""
    value, need = 0, k
    for i in range(len(slices) - 1, -1, -1):
        with_bit = rows & slices[i]
        n = _count(with_bit)
        if n >= need:
            rows, value = with_bit, value | 1 << i
        else:
            rows, need = rows & ~slices[i], need - n
    return value


def _at_least(slices: np.ndarray, rows: np.ndarray, value: int) -> np.ndarray:
    """Those of ``rows`` whose number is at least ``value``."""
    if value <= 0:
        return rows
    above, equal = np.zeros_like(rows), rows
    for i in range(len(slices) - 1, -1, -1):
        if value >> i & 1:
            equal = equal & slices[i]
        else:
            above, equal = above | (equal & slices[i]), equal & ~slices[i]
    return above | equal


class BitSlicedBlock:
    """One block of the index: ids, whole-number vectors and the slices of their levels."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.whole, self.vectors = ids, vectors, vectors.astype(np.float64)
        self.low = vectors.min(axis=0).astype(np.float64)
        spread = int((vectors.max(axis=0) - self.low).max(initial=0))
        self.shift = max(0, spread.bit_length() - LEVEL_BITS)
        levels = (vectors - self.low).astype(np.int64) >> self.shift
        self.planes = _planes(levels, LEVEL_BITS)
        # What the levels leave out, around its middle.
        self.middle = self.low + (2 ** self.shift - 1) / 2
        rest = self.vectors - self.middle - levels * 2.0 ** self.shift
        self.rest = float(np.sqrt((rest ** 2).sum(axis=1)).max(initial=0))
        self.norm = float(np.sqrt((self.vectors ** 2).sum(axis=1)).max(initial=0))
        self.rows = _planes(np.ones((len(ids), 1), np.int64), 1)[0, 0]

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that hold the k best for the query, and few more."""
        if len(self.ids) <= k:
            return np.arange(len(self.ids))
        cut = max(0, int(np.abs(query).max(initial=0)).bit_length() - LEVEL_BITS + 1)
        weight = np.round(query / 2 ** cut).astype(np.int64)
        size = np.abs(weight)
        slices = max(1, int(size.sum() * (2 ** LEVEL_BITS - 1)).bit_length())
        total = np.zeros((slices, len(self.rows)), np.uint64)
        # A negative weight counts the complement of the level instead.
        for bit in range(int(size.max(initial=0)).bit_length() - 1, -1, -1):
            chosen = np.flatnonzero(size >> bit & 1)
            stack = np.zeros((len(chosen) + 1, slices, len(self.rows)), np.uint64)
            stack[0, 1:] = total[:-1]
            planes = self.planes[chosen]
            stack[1:, :LEVEL_BITS] = np.where((weight[chosen] < 0)[:, None, None], ~planes, planes)[:, :slices]
            total = _sum(stack)
        off = np.linalg.norm(query - weight * 2.0 ** cut) * self.norm + np.linalg.norm(weight * 2.0 ** cut) * self.rest
        slack = int(np.ceil(2 * off / 2.0 ** (cut + self.shift))) + 1
        best = _kth_largest(total, self.rows, k)
        found = _at_least(total, self.rows, best - slack)
        return np.flatnonzero(np.unpackbits(found.view(np.uint8), bitorder="little")[: len(self.ids)])

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """(query_id, vec_id, score) of the k best other rows; ties go to the smaller id."""
        rows = self.candidates(query, k + 1)
        rows = rows[self.ids[rows] != query_id]
        scores = self.whole[rows] @ query
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return [(query_id, int(self.ids[rows[i]]), int(scores[i])) for i in order]


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v): components times ``scale``, rounded down; rows with null or non-finite ones are left out."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    broken = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~broken).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(parts, lambda x: F.floor(x * scale)).alias("v"))


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            rows = part.column("v")
            sizes = np.diff(rows.offsets.to_numpy())
            matrix = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
            matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = rows.flatten().to_numpy()
            yield pa.record_batch({"ids": [part.column("vec_id").to_numpy().tobytes()], "v": [matrix.tobytes()]})


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest inner product with each query.

    Both tables hold whole-number vectors (vec_id, v), as :func:`whole_vectors`
    gives them; products are exact if they fit into 64 bits. A query never finds its own id.
    Shorter vectors count as filled up with zeros. With fewer than k vectors
    all are returned; without any the result is empty. Each block of queries
    meets each block of the index once, and only k rows a pair go on.
    """
    schema = "ids binary, v binary"
    index = materialize(vectors.mapInArrow(_packed, schema), "vector-blocks")
    asked = materialize(queries.mapInArrow(_packed, schema), "query-blocks").select(
        F.col("ids").alias("query_ids"), F.col("v").alias("queries"))

    def unpacked(ids: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(ids, np.int64)
        return ids, np.frombuffer(values, np.int64).reshape(len(ids), -1)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, block = None, None
        for batch in batches:
            for pair in range(batch.num_rows):
                row = {name: batch.column(name)[pair].as_py() for name in batch.schema.names}
                ids, matrix = unpacked(row["ids"], row["v"])
                query_ids, asked = unpacked(row["query_ids"], row["queries"])
                width = max(matrix.shape[1], asked.shape[1])
                filled = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
                if last != (row["ids"], width):
                    last, block = (row["ids"], width), BitSlicedBlock(ids, filled(matrix))
                found = [hit for i, q in zip(query_ids.tolist(), filled(asked)) for hit in block.search(i, q, k)]
                yield pa.record_batch([pa.array(x, pa.int64()) for x in (zip(*found) if found else ([], [], []))],
                                      ["query_id", "vec_id", "score"])

    hits = index.crossJoin(asked).mapInArrow(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every 50th vector among all others."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors)
