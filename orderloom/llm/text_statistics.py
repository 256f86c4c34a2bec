"""Word, line and character statistics used for text quality scoring."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import (
    count_within_segments,
    interval_coverage,
    from_binary,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from orderloom.llm.words import HashSequences, to_sorted_sets, find_words, shingles

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": f"characters of {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_short_words": "words of up to three bytes that begin with a letter A to Z in either case",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_exclamations": "exclamation marks",
    "n_stops": "full stops and commas",
}


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` counts over each full text. Null texts get all zeros."""
    data, text_offsets = from_binary(texts)
    words = find_words(texts)
    hashes = words.hashes()
    word_bytes = words.ends - words.starts
    byte_counts = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(data, text_offsets[1:-1])
        ]
    )

    def count_chars(characters: str) -> np.ndarray:
        return byte_counts[:, list(characters.encode())].sum(axis=1)

    continuation_bytes = byte_counts[:, 0x80:0xC0].sum(axis=1)
    begins_with_letter = np.isin(
        data[words.starts], list(string.ascii_letters.encode())
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": hashes.lengths,
        "word_chars": segment_sums(word_bytes, words.offsets) - continuation_bytes,
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeat_words(hashes),
        "n_lines": n_lines,
        "n_distinct_words": to_sorted_sets(hashes).lengths,
        "n_short_words": segment_sums(
            begins_with_letter & (word_bytes <= 3), words.offsets
        ),
        "n_capitals": count_chars(string.ascii_uppercase),
        "n_digits": count_chars(string.digits),
        "n_exclamations": count_chars("!"),
        "n_stops": count_chars(".,"),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    text_idx = offsets_to_segment_ids(line_lists.offsets.to_numpy())
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    line_keys = text_idx * len(lines) + pc.dictionary_encode(lines).indices.to_numpy()
    distinct_line_text_idx = np.unique(line_keys[is_nonblank]) // len(lines)
    return (
        np.bincount(text_idx[is_nonblank], minlength=len(texts)),
        np.bincount(distinct_line_text_idx, minlength=len(texts)),
    )


def _count_repeat_words(words: HashSequences) -> np.ndarray:
    ngrams = shingles(words, REPEAT_WINDOW)
    starts = concat_ranges(words.offsets[:-1], ngrams.lengths)[
        count_within_segments(*ngrams) > 1
    ]
    return segment_sums(
        interval_coverage(starts, starts + REPEAT_WINDOW, len(words.values)) > 0,
        words.offsets,
    )
