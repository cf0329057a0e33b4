"""Helpers for the NumPy and Arrow code that runs inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


class BoundedCache(dict):
    """A function's results by its string argument, in bounded memory: a long argument counts as several.

    When it is full, the newer half goes. Frequent arguments are among the first to be met, and so stay.
    """

    def __init__(self, compute: Callable, capacity: int):
        super().__init__()
        self.compute = compute
        self.capacity = capacity
        self.load = 0

    def __missing__(self, key: str | bytes):
        value = self.compute(key)
        if self.load > self.capacity:
            while self.load > self.capacity // 2:
                self.load -= 1 + len(self.popitem()[0]) // 16
        self.load += 1 + len(key) // 16
        self[key] = value
        return value


def numbers(rows: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """The named columns as NumPy arrays."""
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items dealt to owners by ``counts``: each item's owner, and its number within that owner."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - lengths_to_offsets(counts)[owner]


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The first position of each run of rows that agree on all keys."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices, each weighing less than ``limit`` without its last item."""
    starts = run_starts(lengths_to_offsets(weights)[:-1] // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the strings' offsets. Null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive values gathered into lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all bits, by the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def split_batches_by_rows(batches: Batches, rows: int) -> Batches:
    """Cut batches down to so many rows."""
    return (
        batch[at : at + rows] for batch in batches for at in range(0, len(batch), rows)
    )


def split_batches_by_bytes(batches: Batches, column: str, limit: int) -> Batches:
    """Cut batches down to about so many bytes of a column of strings, or to a single longer row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in slices_by_weight(sizes, limit))
        pa.default_memory_pool().release_unused()


def rebatch_by_group(batches: Batches, *keys: str) -> Batches:
    """Re-cut batches that are sorted by the keys so that no group is divided. Groups must be bounded."""
    held = None
    for batch in filter(len, batches):
        batch = batch if held is None else pa.concat_batches([held, batch])
        last = run_starts(*numbers(batch, *keys))[-1]
        held = batch.slice(last)
        if last:
            yield batch.slice(0, last)
    if held is not None:
        yield held
