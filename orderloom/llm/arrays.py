"""Numpy helpers for the work inside tasks.

Many short sequences are held as one flat array plus ``offsets``, as in Arrow: sequence ``i``
is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_FACTORS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_FACTORS[1]
    mixed ^= mixed >> 31
    return mixed


def rehash(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Apply hash function number ``seed`` of a family."""
    return mix_hashes(hashes + (seed + 1) * GOLDEN_RATIO_64 % 2**64)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hashes of ordered pairs of integers."""
    return mix_hashes(
        first.astype(np.uint64, copy=False) * GOLDEN_RATIO_64
        + second.astype(np.uint64, copy=False)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of sequences with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its sequence."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each start and length, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each sequence; zero for an empty one."""
    filled = np.diff(offsets) > 0
    partial = np.add.reduceat(values, offsets[:-1][filled])
    totals = np.zeros((len(filled), *values.shape[1:]), partial.dtype)
    totals[filled] = partial
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before in some column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for values in columns:
        starts[1:] |= values[1:] != values[:-1]
    return starts


def interval_coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """For each place below ``size``, how many of the half-open intervals hold it."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(change[:size])


def count_within_segments(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each hash, how often it occurs in its own sequence."""
    keys = combine_hashes(offsets_to_segment_ids(offsets), hashes)
    _, group, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[group]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order of appearance, and each value's place among them."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices that weigh at most ``limit`` plus their last row."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def from_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column. Null counts as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column with the raw bytes of each sequence."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """An array column with one sequence in each row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """A struct column with these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_strings(texts: pa.Array) -> list[str]:
    """Python strings. Null becomes empty, and bytes that are not UTF-8 become U+FFFD."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in raw]
