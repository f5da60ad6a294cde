"""Helpers for processing Arrow batches on executors in slices of bounded size."""

from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

SLICE_BYTES = 1 << 20
SLICE_ROWS = 8192


class Texts(NamedTuple):
    """Strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Build from an Arrow string or binary array, treating nulls as empty strings."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Convert the strings to an Arrow binary array."""
        offsets = np.ascontiguousarray(self.offsets, np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes over a string or list column, never splitting a row.

    A struct column is sized by its first field.
    """
    if pa.types.is_struct(values.type):
        values = values.field(0)
    if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        sizes = 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
            np.int64
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(values):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Build a single-column Arrow UDF that runs on bounded slices, regardless of batch size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch, limit):
                yield func(batch[row_slice])
        release_memory()

    return F.arrow_udf(apply, return_type)


def release_memory() -> None:
    """Release unused Arrow pool memory, which an idle worker would otherwise hold between tasks."""
    pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their offsets, from input sorted by an integer key."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(run_starts(batch[key].to_numpy()))
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
        pending = [batch[start:] for start in starts[-1:]]
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Broadcast bounded-size arguments and lazily build an object once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["data"])
        return state["built"]

    return get_or_create


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers of an array in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``(left, right)`` index pairs in ascending order."""
    pairs = sorted_distinct((left.astype(np.int64) << 32) + right)
    return pairs >> 32, pairs & 0xFFFFFFFF


def build_list_array(
    row_indices: np.ndarray, values: pa.Array, n_rows: int
) -> pa.Array:
    """Group values into one list per row. ``row_indices`` must be in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def build_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_python_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a list. Several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_binary_array(strings: pa.Array) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each value in a binary array."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(strings)), np.uint64
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
