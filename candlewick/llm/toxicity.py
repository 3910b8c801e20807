"""Toxicity by multiple-instance learning: whole documents are labelled, sentences are scored.

A sentence's score is logistic in its hashed words and word beginnings. A
document is toxic if any sentence is: its score is the noisy-or of theirs,
1 - prod(1 - p). Fitting the document labels through it teaches the sentence
scores, which then also locate the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.text_arrays import SpanHasher, flat_bytes, lower_ascii, slices, word_spans
from candlewick.session import materialize, read_table

WEIGHTS = 1 << 18
#: Labelled documents of either kind that a model is fitted on, at most.
SAMPLE = {1: 4000, 0: 6000}
BEGINNINGS = (4, 5)  # bytes
#: A feature takes part if its share of toxic documents differs by so many
#: standard deviations from the usual; rare words would be learnt by heart.
LEAST_DEVIATION, LEAST_DOCUMENTS = 5.0, 4
STEPS, RATE, DECAY, START = 200, 0.5, 1e-5, -5.0
SENTENCE_ENDS = np.frombuffer(b".!?\n", np.uint8)


class Sentences:
    """The sentences of a slice of texts and the hashed features in them.

    ``text``, ``first`` and ``end``: a sentence's text number and byte span;
    ``feature`` and ``sentence``: the features, sentence by sentence.
    """

    def __init__(self, column: pa.Array):
        data, offsets = flat_bytes(column)
        data = lower_ascii(data)
        starts, ends, text = word_spans(data, offsets)
        breaks = np.cumsum(np.isin(data, SENTENCE_ENDS))
        key = np.stack((text, breaks[starts])) if len(starts) else np.zeros((2, 0), np.int64)
        new = np.ones(len(starts), bool)
        new[1:] = (key[:, 1:] != key[:, :-1]).any(axis=0)
        head = np.flatnonzero(new)
        self.text = text[head]
        self.first = starts[head] - offsets[self.text]
        self.end = ends[np.concatenate((head[1:], [len(starts)]))[: len(head)] - 1] - offsets[self.text]
        spans = SpanHasher(data)
        hashes = [spans(starts, ends), *(spans(starts, np.minimum(ends, starts + n)) for n in BEGINNINGS)]
        self.feature = (np.stack(hashes, axis=1) % np.uint64(WEIGHTS)).astype(np.int32).ravel()
        self.sentence = np.repeat((np.cumsum(new) - 1).astype(np.int32), len(hashes))


class LabelledSentences:
    """The telling features of all sampled texts, gathered slice by slice to keep working memory small.

    A feature is telling if it occurs in clearly more, or clearly fewer, toxic
    documents than chance gives.
    """

    def __init__(self, batches: Iterable[pa.RecordBatch]):
        toxic, text, pieces, n_texts, n_sentences = [], [], [], 0, 0
        documents, bad = np.zeros(WEIGHTS, np.int64), np.zeros(WEIGHTS, np.int64)
        for batch in slices(batches):
            parts, labels = Sentences(batch.column("text")), batch.column("toxic").to_numpy()
            # A text lies in one slice, so documents can be counted slice by slice.
            held = np.unique(parts.text[parts.sentence].astype(np.int64) * WEIGHTS + parts.feature)
            feature = held % WEIGHTS
            documents += np.bincount(feature, minlength=WEIGHTS)
            bad += np.bincount(feature[labels[held // WEIGHTS] == 1], minlength=WEIGHTS)
            text.append(parts.text + n_texts)
            pieces.append((parts.feature, parts.sentence + np.int32(n_sentences)))
            toxic.append(labels)
            n_texts += len(labels)
            n_sentences += len(parts.text)
        join = lambda arrays: np.concatenate(arrays) if arrays else np.zeros(0, np.int32)
        self.toxic, self.text = join(toxic), join(text)
        telling = telling_features(documents, bad, self.toxic)
        kept = [(feature[telling[feature]], sentence[telling[feature]]) for feature, sentence in pieces]
        self.feature, self.sentence = join([f for f, _ in kept]), join([s for _, s in kept])


def telling_features(documents: np.ndarray, bad: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which features tell, by how many documents and toxic documents hold each."""
    share = (toxic == 1).mean() if len(toxic) else 0.0
    spread = np.sqrt(np.maximum(documents * share * (1 - share), 1e-9))
    return (np.abs(bad - documents * share) >= LEAST_DEVIATION * spread) & (documents >= LEAST_DOCUMENTS)


def _chances(weights: np.ndarray, bias: float, feature: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
    if bias == -np.inf:
        return np.zeros(n)
    total = np.bincount(sentence, weights[feature], minlength=n) + bias
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _noisy_or(chance: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    return -np.expm1(np.bincount(text, np.log1p(-np.minimum(chance, 1 - 1e-12)), minlength=n))


def fit_sentences(parts: LabelledSentences) -> tuple[np.ndarray, float]:
    """Weights and bias from texts and their labels, by adaptive gradient steps."""
    toxic = parts.toxic
    n, k = len(toxic), len(parts.text)
    feature, sentence = parts.feature, parts.sentence
    weights, seen, bias, bias_seen = np.zeros(WEIGHTS), np.full(WEIGHTS, 1e-8), START, 1e-8
    for _ in range(STEPS):
        chance = _chances(weights, bias, feature, sentence, k)
        whole = np.maximum(_noisy_or(chance, parts.text, n), 1e-9)
        pull = np.where(toxic == 1, -(1 - whole) / whole, 1.0)[parts.text] * chance
        slope = np.bincount(feature, pull[sentence], minlength=WEIGHTS) / n + DECAY * weights
        seen += slope ** 2
        weights -= RATE * slope / np.sqrt(seen)
        bias_slope = pull.sum() / n
        bias_seen += bias_slope ** 2
        bias -= RATE * bias_slope / np.sqrt(bias_seen)
    return weights, float(bias)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on at most ``SAMPLE`` documents of each label, drawn by a hash of their id.

    Rows with a null label or id are left out. Without any
    labelled words every document scores 0. One task fits the bounded sample.
    """
    drawn = [labels.filter(F.col("toxic") == label).select("doc_id", "toxic").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for label, n in SAMPLE.items()]
    chosen = materialize(drawn[0].unionByName(drawn[1]), "labelled-sample")

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = LabelledSentences(batches)
        if len(parts.text):
            weights, bias = fit_sentences(parts)
            yield pa.record_batch({"weights": [weights.astype(np.float32).tobytes()], "bias": [bias]})

    sample = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
    fitted = sample.select("text", "toxic").repartition(1).mapInArrow(fit, "weights binary, bias double").first()
    return (np.frombuffer(fitted["weights"], np.float32), fitted["bias"]) if fitted else (np.zeros(WEIGHTS, np.float32), -np.inf)


def score_toxicity(documents: DataFrame, model: tuple[np.ndarray, float], offending: float = 0.5) -> DataFrame:
    """(doc_id, score, offending): each document's score and its sentences that reach ``offending``.

    A sentence is given by its first byte, its length in bytes and its score.
    Null and wordless texts score 0. Rows are treated one by one, so repeated
    ids give repeated rows; columns other than doc_id and text are not read.
    """
    found = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64())]))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = Sentences(batch.column("text"))
            chance = _chances(*model, parts.feature, parts.sentence, len(parts.text))
            located: list[list] = [[] for _ in range(batch.num_rows)]
            for k in np.flatnonzero(chance >= offending).tolist():
                first, end = int(parts.first[k]), int(parts.end[k])
                located[parts.text[k]].append({"start": first, "length": end - first, "score": float(chance[k])})
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "score": np.clip(_noisy_or(chance, parts.text, batch.num_rows), 0, 1),
                                   "offending": pa.array(located, found)})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        score, "doc_id long, score double, offending array<struct<start:bigint,length:bigint,score:double>>")


def held_out() -> Column:
    """A fifth of the ids, kept from fitting."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels outside the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity(documents, read_table(spark, folder, "labels").filter(~held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
