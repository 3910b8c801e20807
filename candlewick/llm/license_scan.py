"""Finding licence notices with a generalised suffix automaton of licence words.

Every document's words run through one automaton built from whole licence texts
and the notices that refer to them. It gives, at each word, the longest run
ending there that occurs in some notice (the matching statistics). Long runs
that belong to the same notice and lie close together are chained into a span; a
span that covers enough of the notice labels the document, unless a notice of
another licence is covered better there. Short exact phrases are found the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.pandas.types import from_arrow_schema

from candlewick.llm.text_arrays import SpanHasher, flat_bytes, hash_words, lower_ascii, slices, word_spans
from candlewick.session import read_table

#: Phrases that label a document wherever their words stand in a row.
PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))
GNU = (("general", "gpl"), ("lesser general", "lgpl"), ("library general", "lgpl"), ("affero general", "agpl"))
CREATIVE_COMMONS = (
    ("attribution", "cc-by"), ("attribution sharealike", "cc-by-sa"), ("attribution noncommercial", "cc-by-nc"),
    ("attribution noderivatives", "cc-by-nd"), ("attribution noderivs", "cc-by-nd"),
    ("attribution noncommercial sharealike", "cc-by-nc-sa"), ("attribution noncommercial noderivatives", "cc-by-nc-nd"),
    ("attribution noncommercial noderivs", "cc-by-nc-nd"))
#: Openings and usual forms of licence notices.
OPENINGS = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction", "mit"),
    ("licensed under the apache license version 2 0 the license you may not use this file except in compliance "
     "with the license", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met", "bsd"),
    *((f"this {work} is free software you can redistribute it and or modify it under the terms of the gnu {kind} "
       "public license as published by the free software foundation", label)
      for kind, label in GNU for work in ("program", "library")),
    *((f"this work is licensed under the gnu {kind} public license version 3", label) for kind, label in GNU),
    *((f"this work is licensed under a creative commons {kind} {version} license", label)
      for kind, label in CREATIVE_COMMONS for version in ("4 0 international", "3 0 unported")),
)
#: Whole licences, by file name.
TEXTS = {"mit": "mit", "apache-2": "apache-2", "bsd": "bsd", "gpl-2": "gpl", "gpl-3": "gpl", "lgpl-2.1": "lgpl",
         "lgpl-3": "lgpl", "mpl-2": "mpl-2", "cc0": "cc0"}


def _whole_text(name: str) -> str:
    text = Path(__file__).with_name("licenses").joinpath(f"{name}.txt").read_text(encoding="utf-8")
    return " ".join(re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower()))


NOTICES = (*OPENINGS, *((_whole_text(name), label) for name, label in TEXTS.items()))
MIN_RUN = 4  # words of a run that counts towards a span
MAX_GAP = 6  # words between the runs of a span
MIN_COVER = 0.6  # share of a notice's words that a span must hold


class NoticeAutomaton:
    """Suffix automaton over several word sequences.

    ``owners`` tells which notices hold the last ``MIN_RUN`` words of a state,
    ``phrases`` which whole phrases end there.
    """

    def __init__(self, notices: tuple, phrases: tuple):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [text.split() for text, _ in (*notices, *phrases)]
        vocabulary = sorted({word for words in texts for word in words})
        hashes = hash_words(vocabulary)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        code = {vocabulary[k]: i for i, k in enumerate(order.tolist())}
        self.coded = coded = [[code[word] for word in words] for words in texts]
        for words in coded:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.owners: list[set[int]] = [set() for _ in self.step]
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.step]
        for k, words in enumerate(coded):
            state = 0
            for word in words:
                state = up = self.step[state][word]
                while k < len(notices) and up > 0 and k not in self.owners[up]:
                    self.owners[up].add(k)
                    up = self.link[up]
            if k >= len(notices):
                self.phrases[state].append((len(words), phrases[k - len(notices)][1]))
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            self.phrases[state] = self.phrases[state] + self.phrases[self.link[state]]
            if self.length[self.link[state]] >= MIN_RUN:
                self.owners[state] = self.owners[self.link[state]]

    def _add(self, length: int, link: int, step: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.step) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the longest string of ``state`` followed by ``word``, cut off its longer ones if need be."""
        to = self.step[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        own = self._add(self.length[state] + 1, self.link[to], dict(self.step[to]))
        self.link[to] = own
        while state >= 0 and self.step[state].get(word) == to:
            self.step[state][word] = own
            state = self.link[state]
        return own

    def _extend(self, state: int, word: int) -> int:
        if word in self.step[state]:
            return self._split(state, word)
        new = self._add(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's code, or -1 where no notice has it."""
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, place, -1)

    def held(self, notice: int, words: list[int]) -> int:
        """How many words of a notice stand in runs of ``MIN_RUN`` words that ``words`` has too."""
        runs = lambda codes: zip(*(codes[k:] for k in range(MIN_RUN)))
        known, end, n = set(runs(words)), 0, 0
        for at, run in enumerate(runs(self.coded[notice])):
            if run in known:
                n, end = n + at + MIN_RUN - max(at, end), at + MIN_RUN
        return n

    def follow(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(end, state, length): the longest known run that ends at each word."""
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.step[state]:
                state, length = self.step[state][word], length + 1
            yield end, state, length


def _chain(runs: list[tuple[int, int, set[int]]], words: np.ndarray, automaton: NoticeAutomaton,
           labels: list[str]) -> list[tuple[int, int, int, float]]:
    """(notice, first word, end word, cover) of the spans formed by the runs (start, end, notices) in a text's words.

    Where spans of different labels overlap, the best-covered one stays, the longer one if equal.
    """
    open_spans: dict[int, list[int]] = {}
    spans = []
    for start, end, owners in runs:
        for k in owners:
            span = open_spans.get(k)
            if span and start <= span[1] + MAX_GAP:
                span[2] += end - max(start, span[1])
                span[1] = end
            else:
                if span:
                    spans.append((k, *span))
                open_spans[k] = [start, end, end - start]
    spans += [(k, *span) for k, span in open_spans.items()]
    enough = []
    for k, start, end, held in spans:
        size = len(automaton.coded[k])
        # Repeated words count once; that is looked at only where there are enough words at all.
        if held >= MIN_COVER * size and (held := automaton.held(k, words[start:end].tolist())) >= MIN_COVER * size:
            enough.append((k, start, end, held / size, held))
    best: list[tuple] = []
    for span in sorted(enough, key=lambda s: (-s[3], -s[4])):
        if all(labels[span[0]] == labels[k] or span[2] <= start or end <= span[1] for k, start, end, *_ in best):
            best.append(span)
    return [span[:4] for span in sorted(best, key=lambda s: s[1])]


PLACE = pa.struct([("label", pa.string()), ("word", pa.int64())])
SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("cover", pa.float64())])
FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("phrases", pa.list_(PLACE)), ("spans", pa.list_(SPAN))])


def scan_notices(documents: DataFrame, notices: tuple = NOTICES, phrases: tuple = PHRASES) -> DataFrame:
    """For each document: its word count, places of exact phrases and spans of notices.

    Words are runs of ASCII letters and digits and of anything beyond ASCII,
    A-Z lower-cased, counted from 0. Null texts are empty and have no places.
    Rows are treated one by one, so repeated ids give repeated rows; columns
    other than doc_id and text are not read.
    """
    automaton = NoticeAutomaton(notices, phrases)
    names = [label for _, label in notices]
    shortest = min([MIN_RUN, *(len(text.split()) for text, _ in phrases)])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = flat_bytes(batch.column("text"))
            data = lower_ascii(data)
            starts, ends, text = word_spans(data, offsets)
            n_words = np.bincount(text, minlength=batch.num_rows)
            first = np.concatenate(([0], np.cumsum(n_words)))
            codes = automaton.codes(SpanHasher(data)(starts, ends))
            known = codes >= 0
            turn = np.flatnonzero(np.diff(np.concatenate(([0], np.where(known, text + 1, 0), [0]))))
            turn = np.unique(np.concatenate((turn, first[1:-1])))  # runs end with their text
            places: list[list] = [[] for _ in range(batch.num_rows)]
            runs: list[list] = [[] for _ in range(batch.num_rows)]
            for a, b in zip(turn[:-1].tolist(), turn[1:].tolist()):
                if b - a < shortest or not known[a]:
                    continue
                k = int(text[a])
                at = a - int(first[k])
                for end, state, length in automaton.follow(codes[a:b].tolist()):
                    if length >= MIN_RUN and (owners := automaton.owners[state]):
                        last = runs[k][-1] if runs[k] else None
                        if last and last[2] is owners and last[1] == at + end - 1:
                            runs[k][-1] = (last[0], at + end, owners)
                        else:
                            runs[k].append((at + end - MIN_RUN, at + end, owners))
                    if automaton.phrases[state]:
                        places[k] += [{"label": label, "word": at + end - size}
                                      for size, label in automaton.phrases[state] if size <= length]
            spans = [[{"label": notices[n][1], "first_word": s, "end_word": e, "cover": c}
                      for n, s, e, c in _chain(found, codes[at:], automaton, names)]
                     for found, at in zip(runs, first.tolist())]
            yield pa.record_batch([batch.column("doc_id"), pa.array(n_words, pa.int64()),
                                   pa.array(places, FOUND.field("phrases").type),
                                   pa.array(spans, FOUND.field("spans").type)], FOUND)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.col("text").cast("string").alias("text")).mapInArrow(scan, from_arrow_schema(FOUND))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence labels, by exact phrases alone and with matched notices."""
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    covers = F.array_max(F.transform("spans", lambda s: s["cover"]))
    return scan_notices(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        labels("phrases.label").alias("base_labels"), labels("phrases.label", "spans.label").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(covers, F.lit(0.0))).alias("score"))
