"""Finds licence notices in texts with a positional index of their rare words.

A notice is a known text of some words with phrases that every copy must
hold. Which of its words are rare is learned from all documents. A file is
looked up by the rarest words it shares with a notice; where several of them
stand as far apart as in the notice, its phrases are compared word by word.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.batches import by_bytes


class Notice(NamedTuple):
    """A licence notice: its label, its text, the phrases it can't do without, and how many words a copy may be shifted by."""

    label: str
    text: str
    phrases: tuple[str, ...]
    slack: int = 8


# Phrases that name a licence, and the licence.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# The standard notices of common licences, without names and years, and a phrase or two that only they hold.
NOTICES = [
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
           "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the Software, and to permit persons to whom the Software is furnished to do so",
           ("to deal in the software without restriction",)),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
           "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
           ("with or without fee is hereby granted", "appear in all copies")),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met: Redistributions of source code must retain the above "
           "copyright notice, this list of conditions and the following disclaimer",
           ("redistribution and use in source and binary forms", "must retain the above copyright notice")),
    Notice("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the "
           "License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
           "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES "
           "OR CONDITIONS OF ANY KIND", ("apache org licenses license 2 0",)),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
           "(at your option) any later version", ("under the terms of the gnu general public license",)),
    Notice("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
           "Lesser General Public License as published by the Free Software Foundation",
           ("gnu lesser general public license",)),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
           "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
           ("terms of the mozilla public license",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
           "modify, publish, use, compile, sell, or distribute this software",
           ("unencumbered software released into the public domain",)),
    Notice("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial "
           "applications, and to alter it and redistribute it freely", ("to alter it and redistribute it freely",)),
    Notice("cc-by", "licensed under CC BY 4.0", ("cc by 4 0",), 0),
    Notice("cc-by-sa", "licensed under CC BY-SA 4.0", ("cc by sa",), 0),
    Notice("cc-by-nc", "licensed under CC BY-NC 4.0", ("cc by nc",), 0),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International License",
           ("creative commons attribution noncommercial",), 0),
    *(Notice(label, name, (name,), 0) for name, label in NAMES.items()),
]

ANCHORS = 6      # rarest shared words that a file is looked up by
AGREEING = 2     # of these, how many must stand as in the notice
LEAST = 0.6      # share of a notice, by the weight of its words, that a copy must hold in place

# Bytes of words: ASCII letters (lower-cased), digits and all that isn't ASCII; the rest parts words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(texts: Iterable[pa.Scalar]) -> list[list[bytes]]:
    return [t.as_buffer().to_pybytes().translate(WORD_BYTES).split() if t.is_valid else [] for t in texts]


class PositionalIndex:
    """The words of all notices by number, with their places in each notice and their weights."""

    def __init__(self, notices: Sequence[Notice]):
        split = lambda text: text.encode().translate(WORD_BYTES).split()
        self.notices = notices
        self.numbers = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(
            split(" ".join([n.text, *n.phrases])) for n in notices)))}
        number = lambda text: np.array([self.numbers[w] for w in split(text)], np.int32)
        self.texts = [number(n.text) for n in notices]
        self.phrases = []
        for notice, text in zip(notices, self.texts):
            phrases = list(map(number, notice.phrases))
            places = [next((i for i in range(len(text)) if np.array_equal(text[i:i + len(p)], p)), None) for p in phrases]
            if None in places:
                raise ValueError(f"a phrase of the notice for {notice.label} isn't part of its text")
            self.phrases.append(list(zip(places, phrases)))
        self.margin = max(map(len, self.texts)) + 2 * max(n.slack for n in notices)
        self.weights = np.ones(len(self.numbers))

    def lines(self, words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' words in one line, -1 for others, and where each text starts in it.

        Stretches of -1 keep what belongs to two texts apart.
        """
        sizes = np.array([len(w) for w in words], np.int64)
        starts = self.margin + np.cumsum(sizes + self.margin) - sizes - self.margin
        line = np.full(self.margin + int((sizes + self.margin).sum()), -1, np.int32)
        flat = np.fromiter(map(self.numbers.get, chain.from_iterable(words), repeat(-1)), np.int32, int(sizes.sum()))
        line[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(len(flat))] = flat
        return line, starts

    def scan(self, line: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each notice found in a line, with its places there and the share of it found in place."""
        known = np.flatnonzero(line >= 0)
        known = known[np.argsort(line[known], kind="stable")]
        bounds = np.searchsorted(line[known], np.arange(len(self.numbers) + 1))
        owner = np.searchsorted(starts, known, "right") - 1
        present = np.zeros((len(starts), len(self.numbers)), bool)
        present[owner, line[known]] = True
        for which, (notice, text, phrases) in enumerate(zip(self.notices, self.texts, self.phrases)):
            possible = present[:, np.concatenate([p for _, p in phrases])].all(axis=1)
            if possible.any():
                at = self._agreeing(text, notice.slack, possible, present, known, owner, bounds)
                at = self._with_phrases(line, at, phrases, notice.slack)
                shares = self._shares(line, at, text, notice.slack)
                yield which, at[shares >= LEAST], shares[shares >= LEAST]

    def _agreeing(self, text, slack, possible, present, known, owner, bounds) -> np.ndarray:
        """Where the notice would start, by at least ``AGREEING`` of the rarest words that a text shares with it."""
        asked = np.zeros(len(possible), np.int64)
        found = []
        words = np.unique(text)
        for word in words[np.argsort(-self.weights[words], kind="stable")]:
            use = possible & present[:, word] & (asked < ANCHORS)
            asked += use
            span = slice(bounds[word], bounds[word + 1])
            places = known[span][use[owner[span]]]
            if len(places):
                found.append(np.unique(np.subtract.outer(places, np.flatnonzero(text == word))))
        at = np.unique(np.concatenate(found))
        votes = np.zeros(len(at), np.int64)
        for places in found:
            next_ = np.searchsorted(places, at - slack)
            votes += places[np.minimum(next_, len(places) - 1)] - at <= slack
            votes -= next_ == len(places)
        return at[votes >= AGREEING]

    def _with_phrases(self, line, at, phrases, slack) -> np.ndarray:
        """Those of the places that have every phrase where it belongs, moved to where the first one says."""
        for turn, (place, phrase) in enumerate(reversed(phrases)):
            kept = []
            for shift in range(-slack, slack + 1):
                first = np.clip(at + place + shift, 0, len(line) - len(phrase))
                whole = np.ones(len(at), bool)
                for k, word in enumerate(phrase):
                    whole &= line[first + k] == word
                kept.append(at[whole] + (shift if turn == len(phrases) - 1 else 0))
            at = np.unique(np.concatenate(kept))
        return at

    def _shares(self, line, at, text, slack) -> np.ndarray:
        weight = self.weights[text]
        share = np.zeros(len(at))
        for k, word in enumerate(text):
            hit = np.zeros(len(at), bool)
            for shift in range(-slack, slack + 1):
                hit |= line[np.clip(at + k + shift, 0, len(line) - 1)] == word
            share += hit * weight[k]
        return share / weight.sum()


def document_frequencies(docs: DataFrame, index: PositionalIndex) -> np.ndarray:
    """How many documents hold each word of the index, and last the number of documents.

    Tasks count on their own, so the driver gets one row for each word at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(index.numbers) + 1, np.int64)
        for batch in by_bytes(batches):
            line, starts = index.lines(words_of(batch.column("text").cast(pa.binary())))
            known = np.flatnonzero(line >= 0)
            pairs = np.unique((np.searchsorted(starts, known, "right") - 1) * len(counts) + line[known])
            counts += np.bincount(pairs % len(counts), minlength=len(counts))
            counts[-1] += len(starts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], names=["word", "docs"])

    total = np.zeros(len(index.numbers) + 1)
    for row in docs.select("text").mapInArrow(run, "word bigint, docs bigint").groupBy("word").agg(F.sum("docs").alias("docs")).collect():
        total[row.word] = row.docs
    return total


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """The licence notices in every text of ``docs(doc_id, text)``.

    Words are runs of letters, digits and characters beyond ASCII, with A to Z
    lower-cased. Returns doc_id, n_words and ``notices``: for each place the
    number of the notice in the list, its label, its first word in the text
    and the share of it found there, from 0 to 1. A notice that is one phrase
    is found at all its places. A NULL or empty text has no words and no
    notices. Rows are independent, but for the weights of words: repeated rows
    and NULL ids stay, and an empty table gives no rows. Further columns are
    ignored. Texts are taken whole; a task holds a few megabytes of text, or
    one text, at a time.
    """
    index = PositionalIndex(notices)
    held = document_frequencies(docs, index)
    index.weights = np.log((1 + held[-1]) / (1 + held[:-1])) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            words = words_of(batch.column("text").cast(pa.binary()))
            line, starts = index.lines(words)
            found = [[] for _ in words]
            for which, places, shares in index.scan(line, starts):
                owner = np.maximum(np.searchsorted(starts, places, "right") - 1, 0)
                # A copy without its first words would start before its text.
                for doc, place, share in zip(owner.tolist(), np.maximum(places - starts[owner], 0).tolist(), shares.tolist()):
                    found[doc].append({"notice": which, "label": index.notices[which].label, "start": place, "share": min(share, 1.0)})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(w) for w in words], pa.int64()), pa.array(found, FOUND)],
                names=["doc_id", "n_words", "notices"])

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words bigint, notices array<struct<notice: int, label: string, start: bigint, share: double>>")


FOUND = pa.list_(pa.struct([("notice", pa.int32()), ("label", pa.string()), ("start", pa.int64()), ("share", pa.float64())]))


def document_licenses(spark: SparkSession, path: str) -> DataFrame:
    """The licences of all documents: those that a phrase names, and those of any notice."""
    found = find_notices(spark.read.parquet(os.path.join(path, "documents.parquet")))
    names = [i for i, n in enumerate(NOTICES) if n.text in NAMES]
    listed = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n.label))), ",")
    starts = F.transform("named", lambda n: n.start)
    return found.withColumn("named", F.filter("notices", lambda n: n.notice.isin(names))).select(
        "doc_id", "n_words", F.size("named").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed("named").alias("base_labels"), listed("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n.share)), F.lit(0.0)).alias("score"))
