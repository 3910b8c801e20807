"""SimHash fingerprints and their components against plain all-pairs versions."""

import random

import numpy as np
import pytest
import xxhash

from candlewick.llm import simhash


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(bits, radius):
    """For each fingerprint the smallest index that steps of at most ``radius`` bits reach."""
    bits = np.array(bits, np.uint64)
    label = np.arange(len(bits))
    near = [np.flatnonzero(np.bitwise_count(bits ^ b) <= radius) for b in bits]
    while True:
        lower = np.array([label[n].min() for n in near])
        if (lower == label).all():
            return label.tolist()
        label = lower


def test_documents_are_linked_like_all_pairs(make_documents, odd_rows, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE_BYTES", 5000)  # long texts are read in several pieces
    rows = sorted(odd_rows)
    got = {r["doc_id"]: r for r in simhash.linked_documents(make_documents(rows)).collect()}
    bits = [plain_fingerprint(text) for _, text, _ in rows]
    first = smallest_reachable(bits, 3)
    assert len(got) == len(rows)
    for k, (i, _, _) in enumerate(rows):
        assert (got[i]["bits"] % 2 ** 64, got[i]["component_id"]) == (bits[k], rows[first[k]][0])
    assert simhash.linked_documents(make_documents([])).count() == 0


def test_rows_without_an_id_and_repeated_ids(make_documents):
    rows = [(None, "a b c d", None), (None, "only here and nowhere else", None), (7, "a b c d", None), (7, "a b c d", None), (9, "A b\tc d", None)]
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in simhash.linked_documents(make_documents(rows)).collect() if r["component_id"])
    assert got == [(0, 7), (7, 7), (7, 7), (9, 7)]
    assert simhash.linked_documents(make_documents(rows)).count() == 5


@pytest.mark.parametrize("limit", [4, 1024])
def test_crowded_shards_are_split_without_losing_links(spark, limit):
    rng = random.Random(2)
    flip = lambda x, n, among: x ^ sum(1 << b for b in rng.sample(among, n))
    centre = rng.getrandbits(64)
    bits = {rng.getrandbits(64) for _ in range(300)} | {flip(centre, rng.randrange(9), range(10, 34)) for _ in range(500)}
    bits |= {flip(b, rng.randrange(1, 5), range(64)) for b in list(bits)[:200]}
    bits = sorted(b - 2 ** 64 if b >> 63 else b for b in bits)
    roots = {r["id"]: r["root"] for r in simhash.components(simhash.near_links(spark.createDataFrame([(b,) for b in bits], "bits long"), limit=limit)).collect()}
    first = smallest_reachable([b % 2 ** 64 for b in bits], 3)
    assert [roots.get(b, b) for b in bits] == [bits[k] for k in first]
