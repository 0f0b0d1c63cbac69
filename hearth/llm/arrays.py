"""Texts as flat UTF-8 byte arrays, the form in which Arrow hands them to Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Bytes of text handled at once inside a task; one longer text is handled alone.
PIECE_BYTES = 4 << 20


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in a row, and the n + 1 offsets that part its texts.

    Nulls count as empty texts.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(
    batches: Iterable[pa.RecordBatch], text: str, size: int = PIECE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of whole rows holding about `size` bytes of text: rows, bytes and offsets."""
    for batch in batches:
        data, bounds = utf8(batch.column(batch.schema.get_field_index(text)))
        low = 0
        while low < batch.num_rows:
            high = int(np.searchsorted(bounds, bounds[low] + size, "right")) - 1
            high = min(max(high, low + 1), batch.num_rows)
            yield (
                batch.slice(low, high - low),
                data[bounds[low] : bounds[high]],
                bounds[low : high + 1] - bounds[low],
            )
            low = high


def segment_sums(values: np.ndarray, bounds: np.ndarray, dtype=np.float64) -> np.ndarray:
    """Sum of values[bounds[i]:bounds[i + 1]] for each i; empty segments give 0."""
    out = np.zeros(len(bounds) - 1, dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[:-1][full], dtype=dtype)
    return out


def shifted(values: np.ndarray, starts: np.ndarray, fill: int) -> np.ndarray:
    """Each text's values moved one place to the right, with `fill` at every text's start."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[starts] = fill
    return out


def with_text_columns(
    df: DataFrame,
    text: str,
    keep: Sequence[str],
    fields: Sequence[StructField],
    compute: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Sequence[pa.Array]],
    size: int = PIECE_BYTES,
) -> DataFrame:
    """The kept columns and new ones that `compute` derives from whole texts.

    compute gets rows holding about `size` bytes of text, their text bytes and offsets, and
    returns one array for each field.
    A kept column whose name equals a new one's, letter case aside, gives way to it.
    """
    taken = {f.name.lower() for f in fields}
    kept = [c for c in keep if c.lower() not in taken]
    schema = StructType([*(df.schema[c] for c in kept), *fields])
    names = schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in pieces(batches, text, size):
            old = [rows.column(rows.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*old, *compute(rows, data, bounds)], names)

    return df.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)
