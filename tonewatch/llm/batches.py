"""Moving between Arrow batches and flat numpy arrays inside a task."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonewatch.session import ship_library

type Batches = Iterator[pa.RecordBatch]

_OUTPUT_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, column: pa.Array, dtype: str = "u1") -> "Ragged":
        """The bytes of a string or binary column, read as ``dtype``. A null is an empty row."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def stack(cls, parts: list["Ragged"]) -> "Ragged":
        values = np.concatenate([part.values for part in parts])
        return cls.of_lengths(values, np.concatenate([part.lengths for part in parts]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.lengths[rows]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def to_arrow(self) -> pa.Array:
        """A binary column with the bytes of each row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + length - 1``, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def slice_by_size(texts: pa.Array, size: int) -> Iterator[slice]:
    """Runs of rows with about ``size`` bytes of text, to bound the arrays derived from them."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """``mapInArrow`` for functions that need this library on the workers."""

    def run(batches: Batches) -> Batches:
        yield from work(batches)
        # A worker outlives its task, and Arrow would hold on to the freed memory.
        pa.default_memory_pool().release_unused()

    ship_library(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def map_records(
    rows: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Turn each task's tuples into other tuples, which travel in Arrow batches of bounded size."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        waiting, size = [], 0
        for record in work(_iter_records(batches)):
            waiting.append(record)
            size += 64 + sum(
                len(value) for value in record if isinstance(value, str | bytes)
            )
            if size >= _OUTPUT_BATCH_BYTES:
                yield pa.record_batch(list(zip(*waiting)), schema=layout)
                waiting, size = [], 0
        if waiting:
            yield pa.record_batch(list(zip(*waiting)), schema=layout)

    return map_batches(rows, run, schema)


def _iter_records(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )
