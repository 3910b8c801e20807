"""Stages of the corpus pipeline on rows that share ids or have none; every text is made up."""

import random
from collections import Counter

import corpus_pipeline


def test_rows_are_judged_one_by_one_whatever_their_ids(spark, make_documents):
    rng = random.Random(8)
    text = lambda: " ".join(f"w{rng.randrange(500)}" for _ in range(40))
    a, b, c, d = (text() for _ in range(4))
    rows = [(5, a, "x"), (5, b, "x"), (9, b.upper(), "y"), (None, c, "y"), (None, d, None), (9, d + " more", "y"), (5, a, "x")]
    docs = make_documents(rows)
    texts = lambda table: Counter(r["text"].lower() for r in table.collect())
    single = corpus_pipeline.drop_copies(spark, docs, "")
    assert single.columns == docs.columns
    assert texts(single) == Counter([a, b, c, d, d + " more"])
    distinct = corpus_pipeline.drop_near_copies(spark, single, "")
    left = texts(distinct)
    assert distinct.columns == docs.columns and left - Counter([d, d + " more"]) == Counter([a, b, c]) and left.total() == 4
    mixed = corpus_pipeline.mix_sources(spark, distinct, "")
    assert mixed.columns == docs.columns and set(texts(mixed)) <= set(left) and max(texts(mixed).values()) <= 2
    assert {r["doc_id"] for r in mixed.collect()} & {None}


def test_toxic_rows_take_no_clean_row_along(spark, make_documents, tmp_path):
    rng = random.Random(9)
    said = lambda bad: ". ".join(" ".join(f"w{rng.randrange(90)}" for _ in range(8)) + " grumblefink" * bad for _ in range(4))
    rows = [(i, said(i % 4 == 0), None) for i in range(400)] + [(1000, said(1), None), (1000, said(0), None), (None, said(1), None)]
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, make_documents(rows), str(tmp_path)).collect()
    assert {r["text"] for r in kept} == {t for _, t, _ in rows if "grumblefink" not in t}
    assert [r["doc_id"] for r in kept].count(1000) == 1
