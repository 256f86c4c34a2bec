"""Exact sliding-window Jaccard comparison of aligned token segments."""

import numpy as np

from orderloom.llm.arrays import (
    interval_coverage,
    offsets_to_segment_ids,
    run_start_mask,
)


def matching_spans(
    query: np.ndarray,
    source: np.ndarray,
    offsets: np.ndarray,
    length: int,
    similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans of ``query`` that match ``source``, as starts and ends in the flat array.

    Both arrays have the same number of 32-bit tokens per segment. A window of ``length`` tokens
    matches if its token set reaches the Jaccard ``similarity`` with the aligned ``source`` window.
    Overlapping matches are merged and trimmed to start and end on a shared token. Spans shorter
    than ``length`` after trimming are dropped.
    """
    segment_ids = offsets_to_segment_ids(offsets)
    # Interleave both sides, then sort by segment, token and position.
    keys = np.stack([query, source], axis=1).ravel() | segment_ids.repeat(2) << 32
    order = np.argsort(keys, kind="stable")
    token_ids = np.cumsum(run_start_mask(keys[order]))
    positions = order // 2
    is_query = order % 2 == 0

    def count_distinct(selector: np.ndarray | slice) -> np.ndarray:
        """Count distinct tokens per window, using only a token's first occurrence in the window."""
        current = positions[selector]
        previous = np.where(
            run_start_mask(token_ids[selector]), -1, np.roll(current, 1)
        )
        return interval_coverage(
            np.maximum(previous, current - length) + 1, current + 1, len(query)
        )

    union = count_distinct(slice(None))
    intersection = count_distinct(is_query) + count_distinct(~is_query) - union
    in_bounds = np.arange(len(query)) + length <= offsets[segment_ids + 1]
    matches = np.flatnonzero(in_bounds & (intersection / union >= similarity))

    is_covered = interval_coverage(matches, matches + length, len(query)) > 0
    span_ids = np.cumsum(run_start_mask(is_covered, segment_ids))
    is_shared = np.zeros(len(query), bool)
    is_shared[positions[is_query]] = (
        np.bincount(token_ids, ~is_query)[token_ids[is_query]] > 0
    )
    shared_positions = np.flatnonzero(is_shared & is_covered)
    is_span_start = run_start_mask(span_ids[shared_positions])
    starts = shared_positions[is_span_start]
    ends = shared_positions[np.roll(is_span_start, -1)] + 1
    return starts[ends - starts >= length], ends[ends - starts >= length]
