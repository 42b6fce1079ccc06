"""Arrow batches of texts in pieces of bounded size, and lists built from flat arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType


def by_bytes(batches: Iterable[pa.RecordBatch], limit: int = 4 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a piece have at most ``limit`` bytes, or are a single text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column whose rows take ``sizes`` of the flat ``values`` in turn."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def with_columns(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with further columns, which replace those of the same name (in any case) and go last."""
    kept = [name for name in batch.schema.names if name.lower() not in new]
    return pa.RecordBatch.from_arrays([*[batch.column(name) for name in kept], *new.values()], names=[*kept, *new])


def extended(schema: StructType, new: str) -> StructType:
    """The schema that :func:`with_columns` leads to, for columns declared in ``new``."""
    added = StructType.fromDDL(new)
    return StructType([f for f in schema if f.name.lower() not in added.names] + added.fields)
