"""Runs of repeating words against a search of every period at every place."""

import random

import numpy as np
import pytest

from claimspark.llm import periodic_runs


def plain_runs(words):
    """All runs by their definition, slowly."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            stop = at
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            size = stop - at + period
            stretch = words[at:at + size]
            smaller = any(all(stretch[i] == stretch[i + p] for i in range(size - p)) for p in range(1, period))
            if stop > at and size >= max(6, 4 * period) and not smaller:
                found.append((at, size, period))
            at = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_words(draw):
    words = []
    for _ in range(draw.randint(0, 8)):
        turn = [draw.choice("abcdefghijklmnopqrstuvwxyz"[:draw.choice([1, 2, 4, 26])]) for _ in range(draw.choice([1, 2, 3, 7, 8, 9, 15, 40]))]
        words += (turn * 7)[:draw.randint(1, 7 * len(turn))]
    return words


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_a_plain_search(seed):
    draw = random.Random(seed)
    texts = [made_words(draw) for _ in range(5)] + [[]]
    numbers = np.array([ord(w) for t in texts for w in t], np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    found, at = [], 0
    for words in texts:
        found += [(start + at, size, period) for start, size, period in plain_runs(words)]
        at += len(words)
    assert [tuple(r) for r in periodic_runs.text_runs(numbers, owner).tolist()] == found


def test_collapsed_texts_and_report(spark):
    texts = {1: "x " * 30_000, 2: None, 3: "", 4: " \t\n", 5: "say a b  a b\na b a b now", 6: "a b a b a b", 7: "no blank " * 6,
             8: "u u u u u u v w w w w w w", 9: "a b c d"}
    rows = [(i, t, "other") for i, t in texts.items()] + [(5, texts[5], "twice"), (None, "z z z z z z", "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = periodic_runs.collapse_runs(docs)
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()))
    assert got == [(0, [(0, 6, 1)], "z"), (1, [(0, 30_000, 1)], "x"), (2, [], ""), (3, [], ""), (4, [], ""), (5, [(1, 8, 2)], "say a b now"),
                   (5, [(1, 8, 2)], "say a b now"), (6, [], "a b a b a b"), (7, [(0, 6, 1)], "no blank"),
                   (8, [(0, 6, 1), (7, 6, 1)], "u v w"), (9, [], "a b c d")]
    report = {r.doc_id: r for r in periodic_runs.run_report(found).collect()}
    assert tuple(report[8])[:6] == (8, 2, 0, 6, 1, 6000)
    assert tuple(report[9])[:6] == (9, 0, None, None, None, None)
    assert periodic_runs.run_report(periodic_runs.collapse_runs(docs.where("false"))).collect() == []
