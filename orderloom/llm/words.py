"""Vectorized word tokenization and shingling with 64-bit hashes.

Words are delimited by ASCII whitespace: the space and the control characters from tab to carriage
return. Words and shingles are always compared by hash, with a collision probability of about one
in 10**19 per pair.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_hashes,
    from_binary,
    mix_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
)

WORD_CHARACTER = r"[^\x20\x09-\x0D]"

# Byte translation tables that map word delimiters to spaces.
PRESERVE_CASE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
LOWER_CASE = PRESERVE_CASE.lower()
WITHOUT_PUNCTUATION = LOWER_CASE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Small enough to fit in the CPU cache.
HASHES_PER_STEP = 2**15


class HashSequences(NamedTuple):
    """One sequence of hashes for each text."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


class WordSpans(NamedTuple):
    """Word boundaries in ``data``, the concatenated and translated bytes of all texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> HashSequences:
        """Hash each word, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hash_sums = mix_hashes(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_extra_blocks)
        byte_offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = uint64_view[self.starts[word_ids] + byte_offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - byte_offsets, 8)]
        hash_sums[long_words] += segment_sums(
            combine_hashes(byte_offsets, mix_hashes(blocks)),
            lengths_to_offsets(n_extra_blocks),
        )
        return HashSequences(combine_hashes(lengths, hash_sums), self.offsets)


def find_words(texts: pa.Array, translation_table: bytes = PRESERVE_CASE) -> WordSpans:
    """Find the word boundaries in each text. Null texts have no words."""
    raw, text_offsets = from_binary(texts)
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    is_space = data == ord(" ")
    after_boundary = np.append(True, is_space)
    before_boundary = np.append(is_space, True)
    after_boundary[text_offsets] = before_boundary[text_offsets] = True
    starts = np.flatnonzero(after_boundary[:-1] & ~is_space)
    ends = np.flatnonzero(before_boundary[1:] & ~is_space) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each position, zero-padded at the end."""
    result = np.empty_like(hashes)
    for start in range(0, len(hashes), HASHES_PER_STEP):
        block = hashes[start : start + HASHES_PER_STEP + width - 1]
        acc, acc_width = block, 1
        for bit in f"{width:b}"[1:]:
            acc = _combine_rolling_hashes(acc, acc_width, acc, acc_width)
            acc_width = 2 * acc_width
            if bit == "1":
                acc = _combine_rolling_hashes(acc, acc_width, block, 1)
                acc_width = acc_width + 1
        result[start : start + HASHES_PER_STEP] = mix_hashes(acc[:HASHES_PER_STEP])
    return result


def _combine_rolling_hashes(
    left: np.ndarray, left_width: int, right: np.ndarray, right_width: int
) -> np.ndarray:
    """Combine the polynomial hashes of adjacent windows into hashes of their concatenation."""
    combined = left * pow(GOLDEN_RATIO_64, right_width, 2**64)
    combined[:-left_width] += right[left_width:]
    return combined


def shingles(
    words: HashSequences, width: int, *, short_as_one: bool = False
) -> HashSequences:
    """Hash every shingle of ``width`` consecutive words, in text order.

    A shorter text produces no shingles, or one shingle of all its words if ``short_as_one`` is set.
    """
    lengths = words.lengths
    counts = np.maximum(lengths - width + 1, (lengths > 0) & short_as_one)
    if not short_as_one:
        is_full_window = np.ones(len(words.values), bool)
        is_full_window[concat_ranges(words.offsets[:-1] + counts, lengths - counts)] = (
            False
        )
        return HashSequences(
            rolling_hashes(words.values, width)[is_full_window],
            lengths_to_offsets(counts),
        )
    starts = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.values
    return HashSequences(
        rolling_hashes(padded, width)[concat_ranges(starts[:-1], counts)],
        lengths_to_offsets(counts),
    )


def to_sorted_sets(sequences: HashSequences) -> HashSequences:
    """Sort and deduplicate the hashes in each sequence."""
    values = sequences.values.copy()
    offsets = sequences.offsets.tolist()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    distinct = np.flatnonzero(
        run_start_mask(values, offsets_to_segment_ids(sequences.offsets))
    )
    return HashSequences(values[distinct], np.searchsorted(distinct, sequences.offsets))
