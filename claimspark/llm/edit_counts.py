"""Token counts that follow edits without encoding a document again."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.llm.batches import by_bytes
from claimspark.llm.id_archive import byte_pair_encoder

LEAF = 512  # characters in a leaf, at least, where the text has a place to part it
BOUNDARY = re.compile(r"(?<=\S)(?= \S)")  # no token crosses such a place


class Segment(NamedTuple):
    """A stretch of text with its counts: a leaf with its text, or the sum of two segments."""

    chars: int
    tokens: int
    text: str | None = None
    left: "Segment | None" = None
    right: "Segment | None" = None


def leaves_of(text: str) -> list[str]:
    """Part a text at token boundaries."""
    found, at = [], 0
    while at < len(text):
        place = BOUNDARY.search(text, at + LEAF)
        stop = place.start() if place else len(text)
        found.append(text[at:stop])
        at = stop
    return found


def joined(left: Segment | None, right: Segment | None) -> Segment | None:
    if left is None or right is None:
        return left or right
    return Segment(left.chars + right.chars, left.tokens + right.tokens, None, left, right)


def tree(leaves: list[Segment]) -> Segment | None:
    """A balanced tree over leaves in order."""
    while len(leaves) > 1:
        leaves = [joined(*leaves[i:i + 2]) if i + 1 < len(leaves) else leaves[i] for i in range(0, len(leaves), 2)]
    return leaves[0] if leaves else None


def cut(node: Segment | None, at: int, with_touched: bool) -> tuple[Segment | None, Segment | None]:
    """Part a tree between leaves near character ``at``.

    The first part holds the leaves that end there or before, and on request
    the one that ``at`` lies in.
    """
    if node is None:
        return None, None
    if node.text is not None:
        return (node, None) if node.chars <= at or with_touched and at > 0 else (None, node)
    if at >= node.left.chars:
        first, rest = cut(node.right, at - node.left.chars, with_touched)
        return joined(node.left, first), rest
    first, rest = cut(node.left, at, with_touched)
    return first, joined(rest, node.right)


def text_of(node: Segment | None) -> str:
    if node is None:
        return ""
    return node.text if node.text is not None else text_of(node.left) + text_of(node.right)


def edit(root: Segment | None, start: int, stop: int, new: str, count: Callable[[list[str]], list[int]]) -> tuple[Segment | None, int]:
    """Put ``new`` in place of characters ``start`` to ``stop``; also says how many characters were encoded.

    Only leaves that the edit touches are encoded again, with those that hold
    the two characters before it and the one after: the rest still begins and
    ends at token boundaries.
    """
    before, rest = cut(root, max(0, start - 2), False)
    offset = before.chars if before else 0
    touched, after = cut(rest, stop + 1 - offset, True)
    old = text_of(touched)
    leaves = leaves_of(old[:start - offset] + new + old[stop - offset:])
    middle = tree([Segment(len(t), n, t) for t, n in zip(leaves, count(leaves))])
    return joined(joined(before, middle), after), sum(map(len, leaves))


def counts_after_edits(docs: DataFrame, edits: DataFrame, vocabulary: str) -> DataFrame:
    """Token counts of ``docs(doc_id, text)`` before and after ``edits(doc_id, seq, start, stop, new)``.

    An edit replaces the characters from ``start`` up to ``stop`` of the text
    that earlier edits (by ``seq``) left. Places beyond the text mean its end,
    a NULL place its beginning, and a NULL ``new`` deletes. Returns doc_id,
    tokens_before, tokens_after and chars_encoded, the characters that edits
    made necessary to encode. Every row of ``docs`` is returned, a NULL text
    counts as empty, and rows that share a doc_id get the same edits; a NULL
    doc_id gets none. An empty table gives no rows. Further columns are
    ignored.
    """
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    own = (edits.where("doc_id is not null").groupBy("doc_id")
           .agg(F.array_sort(F.collect_list(F.struct("seq", "start", "stop", "new"))).alias("edits")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(vocabulary)
        count = lambda texts: encoder.encode(texts)[1].tolist()
        for batch in by_bytes(batches):
            parts = [leaves_of(t.as_py() or "") for t in batch.column("text")]
            counts = iter(count([leaf for leaves in parts for leaf in leaves]))
            rows = []
            for leaves, changes in zip(parts, batch.column("edits")):
                root = tree([Segment(len(t), next(counts), t) for t in leaves])
                before, encoded = root.tokens if root else 0, 0
                for change in changes.as_py() or ():
                    size = root.chars if root else 0
                    start = min(max(change["start"] or 0, 0), size)
                    stop = min(max(change["stop"] or 0, start), size)
                    root, more = edit(root, start, stop, change["new"] or "", count)
                    encoded += more
                rows.append((before, root.tokens if root else 0, encoded))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                             names=["doc_id", "tokens_before", "tokens_after", "chars_encoded"])

    return docs.select("doc_id", "text").join(own, "doc_id", "left").mapInArrow(
        run, f"doc_id {kind}, tokens_before bigint, tokens_after bigint, chars_encoded bigint")
