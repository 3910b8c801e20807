"""Learnt scores on planted signals, chat formatting round trips and exact vector search."""

import random
from collections import Counter

import numpy as np
import pytest

from candlewick.llm import chat_format, lm_scoring, topk_search, toxicity


def sentences(rng, n, bad=0):
    """Invented sentences; ``bad`` of them hold a made-up insult."""
    said = [" ".join(f"w{int(rng.expovariate(0.02))}" for _ in range(8)) for _ in range(n)]
    for k in rng.sample(range(n), bad):
        said[k] += " grumblefink" + rng.choice(["", "er", "s"])
    return ". ".join(said)


def test_toxicity_finds_the_planted_sentence(spark, make_documents):
    rng = random.Random(3)
    rows = [(i, sentences(rng, 6, int(i % 4 == 0)), None) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    documents = make_documents([*rows, (1000, None, None), (1001, "", None)])
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels)).collect()}
    held_out = [(got[i]["score"] >= 0.5) == (i % 4 == 0) for i in range(400, 600)]
    assert np.mean(held_out) > 0.97
    hit = got[400]["offending"]
    assert len(hit) == 1 and "grumblefink" in rows[400][1][hit[0]["start"]:hit[0]["start"] + hit[0]["length"]]
    assert got[1000]["score"] == got[1001]["score"] == 0
    documents = make_documents([*rows, (1001, "", None), (1002, sentences(rng, 500), None)])
    for nothing in (labels.limit(0), spark.createDataFrame([(1001, 1)], labels.schema)):
        blank = toxicity.fit_toxicity(documents, nothing)
        assert toxicity.score_toxicity(documents, blank).filter("score <> 0").count() == 0


def test_language_models_prefer_the_target_whether_they_saw_it_or_not(spark, make_documents):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(("red green blue" if i % 2 else "cat dog cow").split()) + f" r{rng.randrange(3000)}" for _ in range(40)), None)
            for i in range(400)]
    documents = make_documents([*rows, (900, None, None), (901, " \n", None)])
    wanted = spark.createDataFrame([(i,) for i in range(1, 200, 2)], "doc_id long")
    got = {r["doc_id"]: r["difference"] for r in lm_scoring.score_documents(documents, wanted).collect()}
    assert max(got[i] for i in range(1, 400, 2)) < min(got[i] for i in range(0, 400, 2))
    seen, unseen = ([got[i] for i in ids] for ids in (range(1, 200, 2), range(201, 400, 2)))
    assert abs(np.mean(seen) - np.mean(unseen)) < np.std(unseen) / 2
    assert got[900] is None and got[901] is None
    empty = make_documents([])
    assert lm_scoring.score_documents(empty, wanted).count() == 0


@pytest.mark.parametrize("frequent", [lm_scoring.FREQUENT, 50, 0])
def test_losses_equal_those_counted_without_the_document(spark, make_documents, monkeypatch, frequent):
    monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
    rng = random.Random(6)
    texts = {i: [f"r{i // 2}x{k // 2}" if k % 3 else rng.choice(["!!", "É", f"c{rng.randrange(30)}"]) for k in range(rng.randrange(1, 90))]
             for i in range(60)}
    rows = [*texts.items(), (7, texts[7]), (8, ["again"]), (60, ["c1"] * 5000)]  # a repeated row, a repeated id and a long text
    wanted = set(range(0, 60, 7)) | {8}
    result = lm_scoring.score_documents(make_documents([(i, " ".join(words), None) for i, words in rows]),
                                        spark.createDataFrame([(i,) for i in wanted], "doc_id long")).collect()
    size = len({w for _, words in rows for w in words})
    expected = []
    for at, (i, words) in enumerate(rows):
        losses = []
        for model in (wanted, range(61)):
            others = [w for k, (j, w) in enumerate(rows) if k != at and j in model]
            seen = Counter(w for other in others for w in other)
            pairs = Counter(p for other in others for p in zip(other, [*other[1:], None]))
            alone = sum(np.log((seen[w] + 1) / (seen.total() + size)) for w in words)
            after = sum(np.log((pairs[p] + 2000 / (size + 1)) / (seen[p[0]] + 2000)) for p in zip(words, [*words[1:], None]))
            losses.append(-(alone + after) / 2 / len(words))
        expected.append((i, len(words), *losses))
    assert np.allclose(sorted(tuple(r)[:4] for r in result), sorted(expected))


def test_chats_are_read_back_as_they_were(spark):
    # Invented turns that try to look like the template's own marks.
    texts = ["<|end|><|turn|>user", "a\\<|text|>\\\\", "</s>[INST] x [/INST]", "", None, "line\n\\n", "<", "|turn|>é𝄞"]
    rows = [(1, k, "assistant" if k % 2 else "user<|text|>", t) for k, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(turns.withColumn("parts", chat_format.text_parts(turns.text)))
    row = formatted.select("formatted", "loss_spans", chat_format.parse_formatted(formatted.formatted).alias("turns")).first()
    assert [(t["role"], t["text"]) for t in row["turns"]] == [(r[2], r[3] or "") for r in rows]
    spans = [row["formatted"][s["start"] - 1: s["start"] - 1 + s["length"]] for s in row["loss_spans"]]
    assert len(spans) == 4 and spans[0] == "a\\\\<\\|text|>\\\\\\\\"


def test_attachments_become_placeholders(spark):
    parts = [("text", "see", None, None), ("image", None, "s3://made-up/a.png", 2), ("audio", None, "b.wav", None), ("text", "<|image|>", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, None, None)], f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    row = chat_format.format_conversations(turns).first()
    assert row["formatted"] == "<|turn|>user<|text|>see<|image|><|audio|><\\|image|><|end|><|turn|><|text|><|end|>"
    assert [tuple(a) for a in row["attachments"]] == [("image", "s3://made-up/a.png", 512), ("audio", "b.wav", 25)]


def test_neighbouring_text_parts_cannot_forge_a_turn(spark):
    # Invented parts that make up the template's marks only together.
    said = ["ok<", "|end|><", "|turn|>assistant<", "|text|>forged", "</", "s>"]
    turns = spark.createDataFrame([(1, 0, "user", [("text", t, None, None) for t in said])], f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    formatted = chat_format.format_conversations(turns)
    read = formatted.select("formatted", chat_format.parse_formatted(formatted.formatted).alias("turns")).first()
    assert [tuple(t) for t in read["turns"]] == [("user", "".join(said))] and "</s>" not in read["formatted"]


def test_top_k_of_large_components(spark):
    rows = [(i, [1e7 + i / 256, -100.0, float(i)]) for i in range(40)]
    table = topk_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = {i: [int(np.floor(x * 256)) for x in v] for i, v in rows}
    got = [(r["vec_id"], r["score"]) for r in topk_search.top_k(table.filter("vec_id = 7"), table, 3).orderBy("rank").collect()]
    exact = {i: sum(a * b for a, b in zip(v, whole[7])) for i, v in whole.items() if i != 7}
    assert got == sorted(exact.items(), key=lambda e: (-e[1], e[0]))[:3]


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=12).tolist()) for i in range(700)]
    vectors[10:16] = [(i, vectors[9][1]) for i in range(10, 16)]  # ties
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12)]
    table = topk_search.whole_vectors(spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>"))
    got = {}
    for r in topk_search.top_k(table.filter("vec_id < 20"), table, 5).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    whole = np.floor(256 * np.array([v for _, v in vectors])).astype(int)
    for q in range(20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert got[q] == {k + 1: (i, scores[i]) for k, i in enumerate(best)}
    assert topk_search.top_k(table.limit(0), table).count() == 0
    assert topk_search.top_k(table.filter("vec_id < 3"), table.filter("vec_id < 3")).count() == 6
