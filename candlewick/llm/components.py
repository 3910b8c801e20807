"""Connected components, within a task and across the cluster, and grouped batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import materialize


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n nodes and the links a[i] - b[i]: the smallest node of each node's component."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, in tables that never end within a key's rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys == keys[-1], True))  # sorted: the last key's first row
        if held and (last or held[-1].column(key)[-1].as_py() != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def components(links: DataFrame) -> DataFrame:
    """(id, root) of every id in the links (a, b); ``root`` is the smallest id of its component.

    Every round maps each id to its smallest neighbour and contracts the links,
    which at least halves long chains; no id's neighbours are gathered.
    """
    links = materialize(links.filter("a <> b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        lower = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("root")), "roots")
        if roots is None:
            roots = lower
        else:
            step = lower.select(F.col("id").alias("root"), F.col("root").alias("next"))
            roots = materialize(roots.join(step, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "roots")
        end = lambda name: lower.select(F.col("id").alias(name), F.col("root").alias(f"to_{name}"))
        links = materialize(links.join(end("a"), "a").join(end("b"), "b").select(
            F.col("to_a").alias("a"), F.col("to_b").alias("b")).filter("a <> b").distinct(), "links")
    return roots if roots is not None else links.select(F.col("a").alias("id"), F.col("b").alias("root"))
