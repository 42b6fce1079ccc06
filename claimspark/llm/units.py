"""Token ids of many texts, encoding each distinct word only once."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa


class Growing:
    """An array that takes more values at its end; its room doubles when it is full."""

    def __init__(self, kind: type):
        self._room = np.zeros(1024, kind)
        self.size = 0

    def extend(self, values: np.ndarray) -> None:
        stop = self.size + len(values)
        if stop > len(self._room):
            room = np.zeros(max(stop, 2 * len(self._room)), self._room.dtype)
            room[:self.size] = self.values
            self._room = room
        self._room[self.size:stop] = values
        self.size = stop

    @property
    def values(self) -> np.ndarray:
        return self._room[:self.size]


class UnitEncoder:
    """Encodes texts by their units: the stretches between places that no token crosses.

    ``boundary`` matches such places; ``encode`` is the tokenizer's own batch
    call, so ids are the tokenizer's. Known units are kept until there are
    ``most`` of them, then forgotten, which bounds the memory. A call costs no
    more for the units known before.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], boundary: re.Pattern[str] | None,
                 most: int = 600_000, at_once: int = 50_000):
        self._encode = encode
        self._split = boundary.split if boundary else lambda text: [text]
        self._most = most
        self._at_once = at_once
        self._forget()

    def _forget(self) -> None:
        self._index: dict[str, int] = {}
        self._ids, self._starts, self._sizes = Growing(np.int32), Growing(np.int64), Growing(np.int64)

    def _learn(self, units: list[str]) -> None:
        for at in range(0, len(units), self._at_once):
            part = units[at:at + self._at_once]
            found = self._encode(part)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self._starts.extend(self._ids.size + np.cumsum(sizes) - sizes)
            self._sizes.extend(sizes)
            self._ids.extend(np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())))
            self._index.update(zip(part, range(len(self._index), len(self._index) + len(part))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one flat array, and how many each text has."""
        units = [self._split(text) for text in texts]
        flat = list(chain.from_iterable(units))
        return self._joined(self._places(flat), [len(u) for u in units])

    def encode_units(self, units: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts already cut into units, of which each text has ``counts``."""
        coded = units.dictionary_encode()
        return self._joined(self._places(coded.dictionary.to_pylist())[coded.indices.to_numpy()], counts)

    def _places(self, units: list[str]) -> np.ndarray:
        """Where each unit stands among the known ones, after learning the new ones."""
        if len(self._index) > self._most:
            self._forget()
        if new := [u for u in dict.fromkeys(units) if u not in self._index]:
            self._learn(new)
        return np.fromiter(map(self._index.__getitem__, units), np.int64, len(units))

    def _joined(self, which: np.ndarray, counts: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._sizes.values[which]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._ids.values[np.repeat(self._starts.values[which] - (ends - sizes), sizes) + np.arange(total)]
        last = np.cumsum(counts, dtype=np.int64)
        upto = np.concatenate([[0], ends])[np.concatenate([[0], last])]
        return ids, np.diff(upto)
