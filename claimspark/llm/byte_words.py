"""Ids of the byte-level tokenizer for whole columns of texts.

The tokenizer merges bytes only inside the stretches that its split pattern
finds: words, numbers, punctuation and white space. Columns are cut at places
where such a stretch surely ends, and each distinct piece is encoded once.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimspark.llm.units import UnitEncoder

# Kinds of characters. UNSURE ones may be white space, OTHER ones are not.
UNSURE, LETTER, DIGIT, MARK, APOSTROPHE, NEWLINE, BLANK, OTHER = range(8)
LETTERS = "".join(c for c in map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x250), *range(0x388, 0x482)]) if c.isalpha())
PLAIN_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def _kinds() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each byte, and of each character beyond ASCII by its first two bytes."""
    one = np.full(256, OTHER, np.uint8)
    one[:0x21] = UNSURE
    one[0x21:0x7F] = MARK
    one[[ord(c) for c in LETTERS if c < "\x7f"]] = LETTER
    one[ord("0"):ord("9") + 1] = DIGIT
    one[[ord("'"), ord("\n"), ord(" ")]] = APOSTROPHE, NEWLINE, BLANK
    two = np.full((256, 256), OTHER, np.uint8)
    for c in LETTERS:
        if c > "\x7f":
            two[tuple(c.encode())] = LETTER
    for c in map(chr, range(0x80, 0x10000)):
        if c.isspace():
            two[tuple(c.encode()[:2])] = UNSURE
    return one, two.ravel()


def _ends() -> np.ndarray:
    """Whether a piece may end between two kinds: 1 always, 2 if a word follows the second, 3 if one precedes the first."""
    ends = np.zeros((8, 8), np.uint8)
    words = [LETTER, DIGIT, MARK, APOSTROPHE, OTHER]
    ends[LETTER, [DIGIT, MARK, APOSTROPHE]] = 1
    ends[DIGIT, [LETTER, MARK, APOSTROPHE]] = 1
    ends[MARK, [LETTER, DIGIT]] = 1
    ends[words, NEWLINE] = 1
    ends[words, BLANK] = 2
    ends[NEWLINE, words] = 3
    return ends.ravel()


KIND, WIDE_KIND = _kinds()
ENDS = _ends()
IS_WORD = np.isin(np.arange(8), [LETTER, DIGIT, MARK, APOSTROPHE, OTHER])


def cut(texts: pa.Array, whole: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in turn, and how many each text has.

    NULL counts as empty, and an empty text is one empty piece. No piece ends
    inside one of the strings ``whole``.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if ends[0] == ends[-1]:
        return texts, np.ones(len(texts), np.int64)
    data = data.slice(int(ends[0]), int(ends[-1] - ends[0]))
    ends = ends - ends[0]
    chars = np.frombuffer(data, np.uint8)
    kinds = KIND[chars]
    wide = np.flatnonzero(chars >= 0xC2)
    found = WIDE_KIND[chars[wide].astype(np.int64) << 8 | chars[wide + 1]]
    kinds[wide] = kinds[wide + 1] = found
    unsure = wide[(found == UNSURE) & (chars[wide] >= 0xE0)]
    kinds[unsure + 2] = UNSURE
    rule = ENDS[kinds[:-1] << 3 | kinds[1:]]
    cuts = np.flatnonzero(rule) + 1
    rule = rule[cuts - 1]
    # What lies beyond a text's own first and last character is no word.
    inside = np.ones(len(cuts), bool)
    for away, edge in ((0, ends), (1, ends + 1), (-1, ends - 1)):
        at = np.minimum(np.searchsorted(cuts, edge), len(cuts) - 1) if len(cuts) else np.zeros(0, np.int64)
        at = at[cuts[at] == edge] if len(cuts) else at
        inside[at if away == 0 else at[rule[at] == (3 if away == 1 else 2)]] = False
    inside &= (rule != 2) | IS_WORD[kinds[np.minimum(cuts + 1, len(kinds) - 1)]]
    inside &= (rule != 3) | IS_WORD[kinds[np.maximum(cuts - 2, 0)]]
    for word in whole:
        for match in re.finditer(b"(?=" + re.escape(word) + b")", data):
            a, b = np.searchsorted(cuts, [match.start() + 1, match.start() + len(word)])
            inside[a:b] = False
    cuts = cuts[inside]
    upto = np.searchsorted(cuts, ends)
    starts = np.append(np.insert(cuts, upto[:-1], ends[:-1]), ends[-1])
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), data])
    return pieces, np.diff(upto) + 1


class ColumnEncoder:
    """Encodes columns of texts with a byte-level tokenizer file, without adding special tokens."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        settings = json.loads(vocabulary)
        added = settings.get("added_tokens") or []
        split = settings.get("pre_tokenizer") or {}
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._model = self._tokenizer.model
        self._whole = [t["content"].encode() for t in added]
        # Other settings may join what is cut here, so their texts stay whole.
        self._cuts = (settings.get("normalizer") is None and all(split.get(k) == v for k, v in PLAIN_SPLIT.items())
                      and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["content"].isalpha() for t in added))
        names = {pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0]: c for c in [" ", *LETTERS]}
        self._names = {ord(c): name for name, c in names.items()}
        self._word = re.compile(f" ?[{LETTERS}]+")
        self._units = UnitEncoder(self._encode, None)

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        """The library's ids. A piece of letters is a single word, which needs no splitting before its merges."""
        word, names, merge = self._word.fullmatch, self._names, self._model.tokenize
        simple = [self._cuts and word(p) is not None for p in pieces]
        rest = iter(self._tokenizer.encode_batch_fast([p for p, s in zip(pieces, simple) if not s], add_special_tokens=False))
        return [[t.id for t in merge(p.translate(names))] if s else next(rest).ids for p, s in zip(pieces, simple)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one flat array, and how many each text has."""
        if not self._cuts:
            return self._units.encode(pc.fill_null(texts, "").to_pylist())
        return self._units.encode_units(*cut(texts, self._whole))
