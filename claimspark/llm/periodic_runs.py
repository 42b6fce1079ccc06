"""Finds stretches of words that go round in circles, and collapses each to one turn.

A run is a stretch of consecutive words in which every word equals the one
``period`` words before, for the smallest such period; it makes at least
``TURNS`` turns, has at least ``SHORTEST`` words and can't be extended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.llm.batches import by_bytes

TURNS = 4
SHORTEST = 6
GRAM = 8  # words hashed together when long periods are looked for


def frequent_segments(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places that a run can cover, and the segment each of them is in.

    In a run every word occurs at least ``TURNS`` times. So a word that is
    rarer within its segment (at first, within its text) splits the segment
    there, which may make further words too rare in the parts. Segments that
    lose no word any more are done.
    """
    places, segment = np.arange(len(words)), texts
    done: list[np.ndarray] = []
    while len(places):
        _, which, counts = np.unique(segment * (int(words.max()) + 1) + words[places], return_inverse=True, return_counts=True)
        frequent = counts[which] >= TURNS
        split = np.zeros(int(segment.max()) + 1, bool)
        split[segment[~frequent]] = True
        open_ = split[segment]
        done.append(places[~open_])
        left = frequent & open_
        places, segment = places[left], segment[left]
        segment = np.cumsum(np.append(True, (np.diff(places) != 1) | (np.diff(segment) != 0)))[:len(places)]
        long = np.bincount(segment)[segment] >= SHORTEST if len(places) else segment > 0
        places, segment = places[long], segment[long]
    kept = np.sort(np.concatenate([np.zeros(0, np.int64), *done]))
    return kept, np.cumsum(np.append(True, (np.diff(kept) != 1) | (np.diff(texts[kept]) != 0)))[:len(kept)]


def _equal_from(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, going up or down, equal the one ``lag`` further on."""
    most = len(words) - lag - at if step > 0 else at + 1
    count, chunk = 0, 64
    while count < most:
        size = min(chunk, most - count)
        first = at + count if step > 0 else at - count - size + 1
        other = words[first:first + size] != words[first + lag:first + lag + size]
        if other.any():
            return count + int(np.argmax(other[::step]))
        count, chunk = count + size, chunk * 2
    return count


def runs_by_lag(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs of ``words`` as (start, length, period), by comparing the words with themselves at every lag.

    No run may be longer than ``longest``. Short lags are compared at every
    place. A run with a longer period covers places ``lag`` apart with the
    same ``GRAM`` words three times in a row, so it's enough to look at every
    ``lag``-th place: all lags together cost n log n. A stretch within a run
    found at a smaller lag is that run again.
    """
    found = []
    reach = np.zeros(len(words) + 1, np.int64)  # where the furthest run over each place ends
    grams = np.zeros(max(0, len(words) - GRAM + 1), np.uint64)
    for k in range(GRAM):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(grams)].astype(np.uint64)

    def keep(start: int, stop: int, lag: int) -> None:
        if stop - start >= max(SHORTEST, TURNS * lag) and reach[start] < stop:
            found.append((start, stop - start, lag))
            np.maximum(reach[start:stop], stop, out=reach[start:stop])

    for lag in range(1, longest // TURNS + 1):
        if lag < GRAM:
            equal = np.concatenate([[False], words[lag:] == words[:-lag], [False]])
            edges = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2)
            for start, stop in edges[edges[:, 1] - edges[:, 0] + lag >= max(SHORTEST, TURNS * lag)].tolist():
                keep(start, stop + lag, lag)
            continue
        sample = grams[::lag]
        again = sample[1:] == sample[:-1]
        for at in (np.flatnonzero(again[1:] & again[:-1]) * lag).tolist():
            if reach[at] < at + 2 * lag + GRAM:
                keep(at + 1 - _equal_from(words, at, lag, -1), at + _equal_from(words, at, lag, 1) + lag, lag)
    return found


def text_runs(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """All runs of several texts, as rows (start, length, period) in order; ``texts`` numbers each word's text."""
    places, segment = frequent_segments(words, texts)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    # A number of its own between two segments keeps runs within them.
    spread = np.arange(len(places)) + segment
    line = -np.arange(1, spread[-1] + 2, dtype=np.int64)
    line[spread] = words[places]
    runs = np.array(runs_by_lag(line, int(np.bincount(segment).max())), np.int64).reshape(-1, 3)
    where = np.zeros(len(line), np.int64)
    where[spread] = places
    runs[:, 0] = where[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text of ``docs(doc_id, text)``, and the text without their repeats.

    Words are what ASCII white space parts, counted from 0. Returns doc_id,
    ``runs`` (start, length and period, by start, then period) and
    ``collapsed``: the words joined by one blank, without those that some run
    holds after its first turn. A NULL or blank text has no runs and collapses
    to an empty text. Rows are independent: repeated rows and NULL ids stay,
    and an empty table gives no rows. Further columns are ignored. Texts are
    taken whole; a task holds a few megabytes of text, or one text, at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            # Bytes are split at ASCII white space only.
            split = [t.as_buffer().to_pybytes().split() if t.is_valid else [] for t in batch.column("text").cast(pa.binary())]
            sizes = np.array([len(words) for words in split])
            ends = np.cumsum(sizes)
            flat = pa.array([word for words in split for word in words], pa.binary())
            texts = np.repeat(np.arange(len(split)), sizes)
            runs = text_runs(flat.dictionary_encode().indices.to_numpy().astype(np.int64), texts)
            start, length, period = runs.T
            depth = np.zeros(len(flat) + 1, np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, start + length, -1)
            kept = np.cumsum(depth[:-1]) == 0
            owner = texts[start]
            touched = set(owner.tolist())
            collapsed = [b" ".join(words if i not in touched else [w for w, k in zip(words, kept[end - len(words):end]) if k])
                         for i, (words, end) in enumerate(zip(split, ends.tolist()))]
            offsets = np.searchsorted(owner, np.arange(len(split) + 1)).astype(np.int32)
            first = (ends - sizes)[owner]
            fields = pa.StructArray.from_arrays(list(map(pa.array, (start - first, length, period))), ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), fields), pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "collapsed"])

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """One row per text of :func:`collapse_runs`: its number of runs, its longest run and digests of both results.

    The longest run is the first of those with most words; ``exponent_milli``
    is how often it goes round, in thousandths. All four are NULL without one.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","), r.period.cast("string"), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
