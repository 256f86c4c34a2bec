"""Similarity search of text segments against all earlier segments with the same anchor token.

A *context* is the segment spanned by all windows around an anchor. It has a ``doc_rank``, 32-bit
``tokens`` and a ``lead``, the number of tokens before the anchor. Query contexts are compared with
the candidate source contexts (``holders``) in the same ``tile``.

Few pairs need exact verification, and pruning the others loses no matches. A candidate's tokens
give an upper bound on what it can cover. If a query's frequent tokens alone cannot match under that
bound, a match needs one of its rare tokens, the *probes*, so only candidates with one are checked.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from orderloom.llm.arrays import (
    combine_hashes,
    factorize,
    from_binary,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_weight,
    concat_ranges,
    run_start_mask,
)
from orderloom.llm.passage_match import matching_spans
from orderloom.llm.words import HashSequences, to_sorted_sets

# Probe that matches every candidate, for queries whose rare tokens would not narrow the search.
_WILDCARD_TOKEN = 2**32
_TOKENS_PER_STEP = 2**16
_BRUTE_FORCE_THRESHOLD = 16
_FILTER_BITS = 11
_SOURCE_BITS = 30


class _Sets(NamedTuple):
    """The token sets of all sliding windows, with one column per context.

    Rows are token positions centred on the anchor; for ``sizes`` they are windows. A token
    ``enters`` or ``leaves`` the set unless the window contains another occurrence at that time.
    """

    inside: np.ndarray
    enters: np.ndarray
    leaves: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, grid: np.ndarray, inside: np.ndarray) -> "_Sets":
        enters = inside.copy()
        leaves = inside.copy()
        outside = ~inside
        for lag in range(1, len(grid) // 2 + 1):
            differs = (grid[lag:] != grid[:-lag]) | outside[lag:] | outside[:-lag]
            enters[lag:] &= differs
            leaves[:-lag] &= differs
        return cls(inside, enters, leaves, _sliding_sizes(enters, leaves))

    def take(self, rows: np.ndarray) -> "_Sets":
        return _Sets(*(values.take(rows, axis=1) for values in self))

    def may_cover(
        self,
        is_open: np.ndarray,
        is_shared: np.ndarray,
        min_set_sizes: np.ndarray,
        similarity: float,
    ) -> np.ndarray:
        """Check whether a candidate sharing only these tokens could cover an unmatched token.

        The candidate's sets have at least ``min_set_sizes`` tokens. Every window contains the
        anchor, so the matching windows form a single span.
        """
        length = len(self.sizes)
        intersection = _sliding_sizes(self.enters & is_shared, self.leaves & is_shared)
        union = self.sizes + np.maximum(min_set_sizes - intersection, 0)
        in_bounds = self.inside[:length] & self.inside[length - 1 :]
        first, last = _mask_bounds(in_bounds & (intersection / union >= similarity))
        positions = np.arange(len(is_shared), dtype=first.dtype)[:, None]
        first, last = _mask_bounds(
            is_shared & (first <= positions) & (positions < last + length)
        )
        is_coverable = is_open & (first <= positions) & (positions <= last)
        return (last - first >= length - 1) & is_coverable.any(axis=0)


class _Contexts:
    """A table of contexts stored as flat arrays and as a ``grid`` with one column per context."""

    def __init__(self, rows: pa.Table, length: int):
        data, offsets = from_binary(rows["tokens"])
        self.tokens = data.view(np.uint32)
        self.offsets = offsets // 4
        self.length = length
        lead = rows["lead"].to_numpy()
        self.sizes, self.anchor = np.diff(self.offsets), self.offsets[:-1] + lead
        relative_positions = np.arange(1 - length, length)[:, None]
        self.grid = self.around_anchors(self.tokens)
        self.sets = _Sets.of(
            self.grid,
            (-lead <= relative_positions) & (relative_positions < self.sizes - lead),
        )

    def around_anchors(self, values: np.ndarray) -> np.ndarray:
        """Arrange a flat array of per-token values in the same layout as ``grid``."""
        views = sliding_window_view(
            np.pad(values, self.length - 1), 2 * self.length - 1
        )
        return np.ascontiguousarray(views[self.anchor].T)


class _TokenBloomFilters:
    """A Bloom filter of each context's tokens."""

    def __init__(self, contexts: _Contexts):
        rows = np.arange(len(contexts.anchor))
        self.is_set = np.zeros(len(rows) << _FILTER_BITS, bool)
        grid = np.where(
            contexts.sets.inside, contexts.grid, contexts.tokens[contexts.anchor]
        )
        for slots in self._slots(grid, rows):
            self.is_set[slots] = True

    def may_hold(self, grid: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Test each column's tokens against its context in ``rows``; False is definitely absent."""
        return np.logical_and(*map(self.is_set.take, self._slots(grid, rows)))

    @staticmethod
    def _slots(grid: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        for bits in (grid & 2**_FILTER_BITS - 1, grid >> 32 - _FILTER_BITS):
            yield rows << _FILTER_BITS | bits


class _Postings:
    """Inverted index from token to sorted candidates. Small tiles use only ``_WILDCARD_TOKEN``."""

    def __init__(self, holders: _Contexts, tile: np.ndarray):
        indexed_rows = np.flatnonzero(np.bincount(tile)[tile] > _BRUTE_FORCE_THRESHOLD)
        keys = (
            holders.grid.take(indexed_rows, axis=1).astype(np.int64) << _SOURCE_BITS
            | indexed_rows
        )
        wildcard_keys = _WILDCARD_TOKEN << _SOURCE_BITS | np.arange(len(tile))
        self.keys = np.append(
            np.sort(keys[holders.sets.enters.take(indexed_rows, axis=1)]), wildcard_keys
        )

    def find(
        self, tokens: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and count of each token's postings for candidates in [start, stop)."""
        keys = tokens.astype(np.int64) << _SOURCE_BITS
        offsets = np.searchsorted(self.keys, keys | start)
        return offsets, np.searchsorted(self.keys, keys | stop) - offsets

    def pairs(
        self, rows: np.ndarray, tokens: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (row, candidate) pairs from the postings ``find`` locates."""
        offsets, counts = self.find(tokens, start, stop)
        source_rows = self.keys[concat_ranges(offsets, counts)] % 2**_SOURCE_BITS
        pairs = np.sort(rows.repeat(counts) << _SOURCE_BITS | source_rows)
        return np.divmod(pairs[run_start_mask(pairs)], 2**_SOURCE_BITS)


def search_sources(
    queries: pa.Table, holders: pa.Table, length: int, similarity: float
) -> np.ndarray:
    """Return the row, start, end and source of spans covering an unmatched (``is_open``) token.

    Each query is compared with the earlier candidates in its tile, earliest first, in rounds of
    doubling size, until the candidates are exhausted or it has no unmatched tokens left.
    """
    results = [np.zeros((4, 0), np.int64)]
    if not len(queries) or not len(holders):
        return results[0]
    sort_keys = ("tile", "doc_rank", "lead", "tokens")
    holders = dedup_contexts(holders, "tile").sort_by(
        [(key, "ascending") for key in sort_keys]
    )
    tile, rank = (
        np.unique(np.concatenate([queries[key], holders[key]]), return_inverse=True)[1]
        for key in ("tile", "doc_rank")
    )
    query_tile, source_tile = np.split(tile, [len(queries)])
    query_keys, source_keys = np.split(tile << 32 | rank, [len(queries)])
    cursor, limit = np.searchsorted(source_tile, query_tile), np.searchsorted(
        source_keys, query_keys
    )
    eligible_rows = np.flatnonzero(cursor < limit)
    if not len(eligible_rows):
        return results[0]
    queries, query_tile, cursor, limit = (
        data.take(eligible_rows) for data in (queries, query_tile, cursor, limit)
    )
    query_ctx = _Contexts(queries, length)
    source_ctx = _Contexts(holders, length)

    is_open = (
        query_ctx.around_anchors(from_binary(queries["is_open"])[0].view(bool))
        & query_ctx.sets.inside
    )
    postings = _Postings(source_ctx, source_tile)
    bloom_filters = _TokenBloomFilters(source_ctx)
    max_duplicates = np.zeros(len(tile), np.int32)
    np.maximum.at(
        max_duplicates,
        source_tile,
        source_ctx.sizes - source_ctx.sets.enters.sum(axis=0),
    )
    use_index = limit - cursor > _BRUTE_FORCE_THRESHOLD
    lookup_rows = np.flatnonzero(use_index)
    scan_rows = np.flatnonzero(~use_index)
    counts = postings.find(
        query_ctx.grid.T[lookup_rows],
        cursor[lookup_rows, None],
        limit[lookup_rows, None],
    )[1].T
    probe_rows, probes = _select_probes(
        query_ctx,
        lookup_rows,
        is_open,
        counts,
        max_duplicates[query_tile[lookup_rows]],
        similarity,
    )
    probe_rows = np.append(probe_rows, scan_rows)
    probes = np.append(probes, np.full(len(scan_rows), _WILDCARD_TOKEN))

    source_ranks = holders["doc_rank"].to_numpy()
    round_size = 1
    while (is_active := (is_open.any(axis=0) & (cursor < limit))[probe_rows]).any():
        probe_rows = probe_rows[is_active]
        probes = probes[is_active]
        was_open = is_open.copy()
        stop = np.minimum(limit, cursor + round_size)
        rows, source_rows = postings.pairs(
            probe_rows, probes, cursor[probe_rows], stop[probe_rows]
        )
        may_match = np.zeros(len(rows), bool)
        for batch in slice_by_weight(query_ctx.sizes[rows], _TOKENS_PER_STEP):
            query_idx = rows[batch]
            source_idx = source_rows[batch]
            is_shared = bloom_filters.may_hold(
                query_ctx.grid.take(query_idx, axis=1), source_idx
            )
            bound_args = (
                was_open.take(query_idx, axis=1),
                is_shared,
                source_ctx.sets.sizes.take(source_idx, axis=1),
            )
            may_match[batch] = query_ctx.sets.take(query_idx).may_cover(
                *bound_args, similarity
            )
        rows = rows[may_match]
        source_rows = source_rows[may_match]
        for batch in slice_by_weight(query_ctx.sizes[rows], _TOKENS_PER_STEP):
            pairs = rows[batch], source_rows[batch]
            start, end, source_idx = _find_matching_spans(
                query_ctx, source_ctx, *pairs, length, similarity
            )
            query_idx = np.searchsorted(query_ctx.offsets, start, side="right") - 1
            positions = (
                query_ctx.anchor[query_idx] + np.arange(1 - length, length)[:, None]
            )
            newly_covered = (
                was_open[:, query_idx] & (start <= positions) & (positions < end)
            )
            position_idx, span_idx = np.nonzero(newly_covered)
            is_open[position_idx, query_idx[span_idx]] = False
            base = query_ctx.offsets[query_idx]
            spans = np.stack(
                [
                    eligible_rows[query_idx],
                    start - base,
                    end - base,
                    source_ranks[source_idx],
                ]
            )
            results.append(spans[:, newly_covered.any(axis=0)])
        cursor, round_size = stop, 2 * round_size
    return np.concatenate(results, axis=1)


def dedup_contexts(holders: pa.Table, group_col: str) -> pa.Table:
    """Deduplicate contexts per ``group_col``, keeping the lowest ``doc_rank`` and input order."""
    tokens = holders["tokens"].combine_chunks().dictionary_encode().indices
    keys = [
        column.to_numpy() for column in (holders[group_col], holders["lead"], tokens)
    ]
    order = np.lexsort((holders["doc_rank"].to_numpy(), *keys))
    return holders.take(np.sort(order[run_start_mask(*(key[order] for key in keys))]))


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the statistics ``with_probes`` needs, per ``chunk`` and token of each context batch.

    Contexts overlap, so a token that occurs in many of them is aggregated into a single row.
    """
    for batch in batches:
        rows, tokens, duplicate_counts = _token_sets(batch)
        chunks, chunk_idx = np.unique(batch["chunk"].to_numpy(), return_inverse=True)
        keys, group_ids = factorize(chunk_idx[rows] << 32 | tokens)
        first_id = np.full_like(keys, np.iinfo(np.int64).max)
        max_duplicates = np.zeros_like(keys)
        last_id = np.full_like(keys, np.iinfo(np.int64).min)
        ranks = batch["doc_rank"].to_numpy()
        np.minimum.at(first_id, group_ids, ranks[rows])
        np.maximum.at(last_id, group_ids, ranks[rows])
        np.maximum.at(max_duplicates, group_ids, duplicate_counts[rows])
        yield pa.record_batch(
            {
                "chunk": chunks[keys >> 32],
                "token": keys % 2**32,
                "n_holders": np.bincount(group_ids),
                "first_id": first_id,
                "n_doubles": max_duplicates,
                "last_id": last_id,
            }
        )


def holders_of(holders: pa.Table, probes: pa.Table) -> pa.Table:
    """Replicate each candidate once for every ``probe`` of its ``anchor`` that it contains."""
    rows, tokens, _ = _token_sets(holders)
    probe_keys = combine_hashes(probes["anchor"].to_numpy(), probes["probe"].to_numpy())
    is_probe = np.isin(
        combine_hashes(holders["anchor"].to_numpy()[rows], tokens), probe_keys
    )
    return holders.take(rows[is_probe]).append_column(
        "probe", pa.array(tokens[is_probe])
    )


def with_probes(
    queries: pa.Table, token_stats: pa.Table, length: int, similarity: float
) -> pa.Table:
    """Replicate each query once per ``probe``; a candidate needs at least one to add coverage.

    ``token_stats`` lists each ``token`` found in a candidate that precedes some query, with its
    total candidate count (``n_holders``), their minimum rank (``first_id``) and the maximum number
    of duplicate tokens in any of them (``n_doubles``).
    """
    token_stats = token_stats.sort_by("token")
    tokens, n_candidates, first_id, max_duplicates = (
        np.append(token_stats[name].to_numpy(), sentinel)
        for name, sentinel in dict(
            token=_WILDCARD_TOKEN, n_holders=0, first_id=0, n_doubles=0
        ).items()
    )
    results = [np.zeros((2, 0), np.int64)]
    for batch in slice_by_weight(np.full(len(queries), length), _TOKENS_PER_STEP):
        query_ctx = _Contexts(queries[batch], length)
        rank = queries[batch]["doc_rank"].to_numpy()
        is_open = query_ctx.around_anchors(
            from_binary(queries[batch]["is_open"])[0].view(bool)
        )
        token_idx = np.searchsorted(tokens, query_ctx.grid)
        counts = n_candidates[token_idx] * (
            (tokens[token_idx] == query_ctx.grid) & (first_id[token_idx] < rank)
        )
        duplicate_counts = max_duplicates[token_idx[length - 1]]
        rows, probes = _select_probes(
            query_ctx,
            np.arange(len(rank)),
            is_open,
            counts,
            duplicate_counts,
            similarity,
        )
        probes = np.where(
            probes == _WILDCARD_TOKEN, query_ctx.tokens[query_ctx.anchor[rows]], probes
        )
        results.append(np.stack([rows + batch.start, probes]))
    rows, probes = np.concatenate(results, axis=1)
    return queries.take(rows).append_column("probe", pa.array(probes))


def _select_probes(
    query_ctx: _Contexts,
    rows: np.ndarray,
    is_open: np.ndarray,
    counts: np.ndarray,
    n_doubles: np.ndarray,
    similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, probe) pairs: the shortest rarest-first token prefix that any match must overlap.

    ``counts`` is the number of earlier candidates containing each token. Duplicate tokens shrink a
    candidate's set by at most ``n_doubles``, which can raise its similarity.
    """
    sets = query_ctx.sets.take(rows)
    grid = query_ctx.grid.take(rows, axis=1).astype(np.int64)
    is_open = is_open.take(rows, axis=1)
    min_set_sizes = sets.sizes - n_doubles
    freq_keys = np.where(
        sets.inside & (counts > 0), np.minimum(counts, 2**30) << 32 | grid, 0
    )
    freq_keys = np.ascontiguousarray(freq_keys)
    columns = np.arange(len(rows))
    cutoffs = np.pad(np.sort(freq_keys, axis=0), [(1, 0), (0, 0)])
    low = np.zeros_like(rows)
    high = np.full_like(rows, len(grid))
    while (low < high).any():
        middle = (low + high) // 2
        needs_more_probes = sets.may_cover(
            is_open, freq_keys > cutoffs[middle, columns], min_set_sizes, similarity
        )
        low = np.where(needs_more_probes, middle + 1, low)
        high = np.where(needs_more_probes, high, middle)
    is_probe = sets.enters & (freq_keys > 0) & (freq_keys <= cutoffs[high, columns])
    use_wildcard = 2 * (counts * is_probe).sum(axis=0) > counts[query_ctx.length - 1]
    is_probe[:, use_wildcard], grid[0, use_wildcard] = False, _WILDCARD_TOKEN
    is_probe[0, use_wildcard] = True
    return rows[np.nonzero(is_probe)[1]], grid[is_probe]


def _token_sets(
    contexts: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, token) pairs and the number of duplicate tokens in each row."""
    data, offsets = from_binary(contexts["tokens"])
    tokens = HashSequences(data.view(np.uint32), offsets // 4)
    sets = to_sorted_sets(tokens)
    return (
        offsets_to_segment_ids(sets.offsets),
        sets.values.astype(np.int64),
        tokens.lengths - sets.lengths,
    )


def _sliding_sizes(enters: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    middle = len(enters) // 2
    sizes = enters[middle:].astype(np.int32)
    sizes[0] += enters[:middle].sum(axis=0, dtype=np.int32)
    sizes[1:] -= leaves[:middle]
    for previous_row, row in pairwise(sizes):
        row += previous_row
    return sizes


def _mask_bounds(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last true row of each column; first > last if there are none."""
    row_numbers = np.arange(1, len(mask) + 1, dtype=np.int32)[:, None]
    return (
        len(mask) - (mask[::-1] * row_numbers).max(axis=0),
        (mask * row_numbers).max(axis=0) - 1,
    )


def _find_matching_spans(
    query_ctx: _Contexts,
    source_ctx: _Contexts,
    rows: np.ndarray,
    source_rows: np.ndarray,
    length: int,
    similarity: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align pairs by anchor and return each matching query span's start, end and first source."""
    sizes = query_ctx.sizes[rows]
    positions = concat_ranges(query_ctx.offsets[rows], sizes)
    source_idx = source_rows.repeat(sizes)
    source_positions = positions + (
        source_ctx.anchor[source_rows] - query_ctx.anchor[rows]
    ).repeat(sizes)
    in_bounds = (source_ctx.offsets[source_idx] <= source_positions) & (
        source_positions < source_ctx.offsets[source_idx + 1]
    )
    query_tokens = query_ctx.tokens[positions]
    source_tokens = np.where(
        in_bounds, source_ctx.tokens.take(source_positions, mode="clip"), ~query_tokens
    )
    start, end = matching_spans(
        query_tokens, source_tokens, lengths_to_offsets(sizes), length, similarity
    )
    start, end, source_idx = (
        positions[start],
        positions[start] + end - start,
        source_idx[start],
    )
    unique_idx = np.unique(start << 32 | end, return_index=True)[1]
    return start[unique_idx], end[unique_idx], source_idx[unique_idx]
