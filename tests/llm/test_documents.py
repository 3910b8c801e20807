"""Operators on documents against brute-force versions of what they compute."""

import hashlib
import os
import re
import time

import numpy as np
import pytest

from pyspark.sql import functions as F

from candlewick.llm import exact_dedup, jaccard_join, license_scan, mixing, packing, repeated_passages
from candlewick.session import fresh_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_dedup_keeps_the_largest_id_and_remembers_batches(spark, make_documents, odd_rows):
    index = exact_dedup.DigestIndex(spark, fresh_dir(spark, "index"), buckets=4)
    documents = make_documents(odd_rows)
    got = {r["id"]: r for r in index.add(documents).collect()}
    for i, text, _ in odd_rows:
        same = [j for j, other, _ in odd_rows if lower(other) == lower(text)]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))
        assert bytes(got[i]["digest"]) == hashlib.sha256(lower(text).encode()).digest()
    later = {r["id"]: r for r in index.add(make_documents([(900, odd_rows[5][1], None), (901, "new", None)])).collect()}
    assert (later[900]["kept"], later[900]["keep_id"], later[901]["kept"]) == (False, 7, True)
    again = index.add(documents).collect()
    assert {r["id"]: r["kept"] for r in again} == {i: r["kept"] for i, r in got.items()}
    assert index.add(make_documents([])).count() == 0


def test_an_index_keeps_its_number_of_buckets(spark, make_documents):
    location = fresh_dir(spark, "index")
    texts = [(i, f"text {i}", None) for i in range(100)]
    first = exact_dedup.DigestIndex(spark, location, buckets=5)
    assert first.add(make_documents(texts)).filter("kept").count() == 100
    spark.sql(f"DROP TABLE {first.table}")  # another session has a catalogue of its own
    later = exact_dedup.DigestIndex(spark, location, buckets=3)
    assert later.buckets == 5 and later.add(make_documents([(i + 500, t, s) for i, t, s in texts])).filter("kept").count() == 0


def test_mix_reaches_targets_within_half_a_document(make_documents, odd_rows):
    rows = [(i, "w " * (5 + i % 7), "abc"[i % 3] if i % 10 else None) for i in range(900)]
    items, sources = mixing.plan_mix(make_documents(rows))
    mix = mixing.fair_mix(items, sources)
    taken = {r["lane"]: r["n"] for r in mix.join(items.select("id", "lane"), "id").groupBy("lane").agg({"size": "sum"})
             .withColumnRenamed("sum(size)", "n").collect()}
    shares = sources.collect()
    assert sum(r["target"] for r in shares) == pytest.approx(1.5 * sum(r["source_size"] for r in shares))
    for r in shares:
        assert r["target"] <= 2 * r["source_size"] + 1e-6 and abs(taken[r["lane"]] - r["target"]) <= 6
    order = [(r["id"], r["pass"]) for r in mix.collect()]
    assert order == [(r["id"], r["pass"]) for r in mixing.fair_mix(*mixing.plan_mix(make_documents(rows))).collect()]
    assert len(set(order)) == len(order)
    assert mixing.fair_mix(*mixing.plan_mix(make_documents([]))).count() == 0
    assert mixing.fair_mix(*mixing.plan_mix(make_documents(odd_rows))).count() > 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packing_gives_back_every_id_once(make_documents, odd_rows):
    from tokenizers import Tokenizer
    definition = packing.read_definition()
    tokenizer = Tokenizer.from_str(definition)
    pieces = packing.pack(make_documents(odd_rows).repartition(3), definition, length=64).collect()
    for i, text, _ in odd_rows:
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    places = sorted(p["sequence_id"] * 64 + p["offset"] for p in pieces)
    ends = sorted(p["sequence_id"] * 64 + p["offset"] + p["length"] for p in pieces)
    assert places[0] == 0 and places[1:] == ends[:-1]
    assert packing.pack(make_documents([]), definition).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_words_learnt_in_parts_have_the_tokenizers_ids():
    from tokenizers import Tokenizer
    definition = packing.read_definition()
    tokenizer, learning = Tokenizer.from_str(definition), packing.WordTokenizer(definition, remembered=12)
    texts = ["don't DON'T end.'s x!'t we'll,", "The THE the, (the) a1b2 3.5 _x x_ x_, ~", "a<|endoftext|>b", "tab\tx\r\ny  z", "\x02 a\x02b",
             "\u0130x \u0130, H\u0331 h\u0331, x\u0338 =\u0338 e\u0301, \u0958x \u00bd x\u00b2, \u1100\u1161. \u03a3\u0391\u03a3,", "", "?!"]
    for _ in range(2):
        for text, ids in zip(texts, learning.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_near_duplicates_equal_all_pairs(make_documents, odd_rows):
    sets = {}
    for i, text, _ in odd_rows:
        words = WORD.findall(lower(text))
        sets[i] = frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else None
    similar = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    got = {r["doc_id"]: r for r in jaccard_join.similar_documents(make_documents(odd_rows)).collect()}
    assert set(got) == set(sets)
    for i, own in sets.items():
        assert got[i]["links"] == len({s for s in sets.values() if s != own and similar(own, s)})
        reached = {i}
        while more := {j for j, s in sets.items() if j not in reached and any(similar(sets[k], s) for k in reached)}:
            reached |= more
        assert got[i]["class_id"] == min(reached)
    assert jaccard_join.similar_documents(make_documents([])).count() == 0


def test_repeated_passages_are_cut_byte_by_byte(make_documents, odd_rows):
    got = {r["doc_id"]: r for r in repeated_passages.without_repeats(make_documents(odd_rows)).collect()}
    seen = set()
    for i, text, _ in sorted(odd_rows):
        raw = (text or "").encode()
        windows = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        assert bytes(got[i]["kept"]) == bytes(c for k, c in enumerate(raw) if k not in gone)
        assert sum(s["end"] - s["start"] for s in got[i]["removed"]) == len(gone)
        seen.update(windows)
    assert repeated_passages.without_repeats(make_documents([])).count() == 0


def test_copies_of_a_common_passage_are_compared_in_pieces(make_documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PIECE_WINDOWS", 400)
    common = "".join(f"{k * k} common words, " for k in range(12))
    rows = [(i << repeated_passages.ID_BLOCK, f"{i} own start {i * i} " + common[i % 3:] + f" own end {i}", "a") for i in range(300)]
    documents = make_documents([*rows, (None, common, "a")])
    runs = repeated_passages.shared_runs(documents.selectExpr("doc_id id", "text").filter("id is not null"))
    held = runs.groupBy("anchor").agg(F.sum(F.size("ids") * (F.length("run") - 49)).alias("n")).agg(F.max("n")).first()[0]
    assert held < 1600  # 300 copies of up to 35 windows each
    seen = set()
    got = {r["doc_id"]: r["kept"] for r in repeated_passages.without_repeats(documents).collect()}
    for i, text, _ in rows:
        windows = [text[k:k + 50] for k in range(len(text) - 49)]
        gone = {b for k, w in enumerate(windows) if w in seen for b in range(k, k + 50)}
        assert got[i].decode() == "".join(c for k, c in enumerate(text) if k not in gone)
        seen.update(windows)
    assert got[None].decode() == common


def test_license_phrases_and_notices(make_documents, odd_rows):
    notice = license_scan.NOTICES[0][0]
    rows = [*odd_rows, (200, "a Under THE mit-license, CC BY-NC; under the MIT License", None),
            (201, "x " + notice.replace("free of charge", "at no charge") + " y", None), (202, notice[:60], None)]
    got = {r["doc_id"]: r for r in license_scan.scan_notices(make_documents(rows)).collect()}
    for i, text, _ in rows:
        words = WORD.findall(lower(text))
        places = {(k, label) for phrase, label in license_scan.PHRASES for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()}
        assert got[i]["n_words"] == len(words)
        assert {(p["word"], p["label"]) for p in got[i]["phrases"]} == places and len(got[i]["phrases"]) == len(places)
    assert [(s["label"], s["first_word"]) for s in got[201]["spans"]] == [("mit", 1)]
    assert not got[202]["spans"]


def test_licenses_are_not_taken_for_their_neighbours(make_documents):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation"
    whole = dict(license_scan.NOTICES[::-1])
    body = lambda name: license_scan._whole_text(name).split()
    texts = [
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 2.5 Generic License", "cc-by-nc-sa"),
        (gnu.format("General"), "gpl"), (gnu.format("Lesser General"), "lgpl"), (gnu.format("Affero General"), "agpl"),
        *((" ".join(body(name)[30:]), label) for name, label in license_scan.TEXTS.items()),
        (" ".join(body("apache-2")[-90:]), "apache-2"),
    ]
    assert set(whole.values()) >= {label for _, label in texts}
    got = {r["doc_id"]: r["spans"] for r in license_scan.scan_notices(make_documents([(i, t, None) for i, (t, _) in enumerate(texts)])).collect()}
    assert [{s["label"] for s in got[i]} for i in range(len(texts))] == [{label} for _, label in texts]


def test_repeated_passages_leave_no_shuffle_files(spark, make_documents):
    def shuffled():
        files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle")}

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    documents = make_documents([(i, f"{i} begins, " + "the same long passage stands in every text " * 3, "a") for i in range(20)])
    before, kept = shuffled(), spark.conf.get(setting)
    spans = repeated_passages.repeated_spans(documents)
    deadline = time.time() + 20
    while shuffled() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before and spans.count() == 19
    assert spark.conf.get(setting) == kept
