"""Feature extraction for the block classifier: tag paths, hashed words and numeric features."""

from collections.abc import Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from orderloom.llm.html_blocks import Page
from orderloom.llm.words import WITHOUT_PUNCTUATION, find_words

_MARKER_BUCKETS = 2**12
PATH_BUCKETS = 3 * _MARKER_BUCKETS
WORD_BUCKETS = 64
N_NUMERIC_FEATURES = 10


class Blocks(NamedTuple):
    """Block features for a batch of pages.

    A block's tag path is the set of hash buckets for the markers of all enclosing elements.
    ``dense`` holds its normalized hashed bag of words, followed by its numeric features.
    """

    paths: np.ndarray
    path_offsets: np.ndarray
    dense: np.ndarray
    page_offsets: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Page]) -> "Blocks":
        """Extract features for every block in the given pages."""
        paths = [path for page in pages for path in _tag_path_features(page)]
        texts = pa.array(
            [block.text for page in pages for block in page.blocks], pa.large_string()
        )
        words = find_words(texts, WITHOUT_PUNCTUATION).hashes()
        flat_indices = offsets_to_segment_ids(words.offsets) * WORD_BUCKETS + (
            words.values % WORD_BUCKETS
        ).astype(int)
        word_counts = np.bincount(
            flat_indices, minlength=len(texts) * WORD_BUCKETS
        ).reshape(-1, WORD_BUCKETS)
        numeric_features = np.reshape(
            [row for page in pages for row in _numeric_features(page)],
            (-1, N_NUMERIC_FEATURES),
        )
        return cls(
            paths=np.array([bucket for path in paths for bucket in path], np.intp),
            path_offsets=lengths_to_offsets(
                np.array([len(path) for path in paths], int)
            ),
            dense=np.hstack(
                [word_counts / words.lengths.clip(1)[:, None], numeric_features],
                dtype=np.float32,
            ),
            page_offsets=lengths_to_offsets(
                np.array([len(page.blocks) for page in pages], int)
            ),
        )

    def of_pages(self, page_indices: np.ndarray) -> tuple["Blocks", np.ndarray]:
        """Return the blocks of the selected pages and their original block indices."""
        n_blocks = np.diff(self.page_offsets)[page_indices]
        block_indices = concat_ranges(self.page_offsets[page_indices], n_blocks)
        path_lengths = (
            self.path_offsets[block_indices + 1] - self.path_offsets[block_indices]
        )
        paths = self.paths[
            concat_ranges(self.path_offsets[block_indices], path_lengths)
        ]
        return (
            Blocks(
                paths,
                lengths_to_offsets(path_lengths),
                self.dense[block_indices],
                lengths_to_offsets(n_blocks),
            ),
            block_indices,
        )


def _tag_path_features(page: Page) -> list[list[int]]:
    """Hash each block's tag path, repeating its two innermost elements in separate bucket ranges."""
    element_buckets = [
        {crc32(marker.encode()) % _MARKER_BUCKETS for marker in markers}
        for markers in page.marks
    ]
    path_buckets = [set()]
    for parent, markers in zip(page.parents[1:], element_buckets[1:]):
        path_buckets.append(
            path_buckets[parent]
            if markers <= path_buckets[parent]
            else path_buckets[parent] | markers
        )
    return [
        [
            *path_buckets[element],
            *(bucket + _MARKER_BUCKETS for bucket in element_buckets[element]),
            *(
                bucket + 2 * _MARKER_BUCKETS
                for bucket in element_buckets[page.parents[element]]
            ),
        ]
        for _, element, _ in page.blocks
    ]


def _numeric_features(page: Page) -> list[tuple[float, ...]]:
    """Compute per-block features such as length, link density, DOM position and sibling text share."""
    depths = [0]
    child_text_lengths = [0.0] * len(page.parents)
    for parent in page.parents[1:]:
        depths.append(depths[parent] + 1)
    for block in page.blocks:
        child_text_lengths[page.parents[block.element]] += len(block.text) * (
            1 - block.link_share
        )
    total_length = sum(child_text_lengths) + 1
    elements = [0, *(block.element for block in page.blocks), 0]
    return [
        (
            1,
            min(len(text), 1024).bit_length() / 4 - 1.5,
            link_share,
            text[-1:] in ".!?",
            text.startswith(("©", "Copyright")),
            child_text_lengths[page.parents[element]] / total_length,
            page.parents[element] == page.parents[prev_element],
            page.parents[element] == page.parents[next_element],
            max(-2, min(2, depths[element] - depths[prev_element])) / 2,
            max(-2, min(2, depths[element] - depths[next_element])) / 2,
        )
        for prev_element, (text, element, link_share), next_element in zip(
            elements, page.blocks, elements[2:]
        )
    ]
