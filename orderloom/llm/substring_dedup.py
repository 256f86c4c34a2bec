"""Remove long passages that are exact or near duplicates of text in an earlier document.

In this module, a token is a word shingle.

1. Group each document's subsequences into compact windows by MinHash, for several hash functions.
2. Look up each MinHash once per chunk to find its earliest window in the corpus. A shared passage
   therefore costs one entry per document, and no document pairs are generated.
3. Interval-join each document's windows that have an earlier match. Subsequences covered by such
   windows under enough hash functions become candidates.
4. Use each matching window to align the candidate with a source segment, and compare them exactly.

The earliest document with a MinHash may contain only a fragment of the passage. Candidates left
unmatched for that reason are checked for equality against all subsequences with the same MinHash,
so exact duplicates are always removed in full. Remaining candidates are compared with all other
earlier occurrences of their MinHashes, so edited copies cannot mask the source of a near duplicate.
For frequent MinHashes, the candidate's rarest tokens are used to prune the possible sources.

That last search matches query contexts (``asks``) against source contexts (``holders``).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    combine_hashes,
    interval_coverage,
    from_binary,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_weight,
    concat_ranges,
    rehash,
    run_start_mask,
    segment_sums,
    to_binary,
    to_lists,
    to_struct,
)
from orderloom.llm.chunks import (
    CHUNK_BYTES,
    Bucket,
    Chunk,
    each_chunk,
    exchange,
    store_chunks,
    map_chunks_with_responses,
)
from orderloom.llm.compact_windows import Windows, compact_windows, window_centres
from orderloom.llm.frames import (
    DOC_KEY,
    batched_arrow_udf,
    join_annotations,
    select_keyed_texts,
    small_buffers,
    store,
    with_struct_fields,
)
from orderloom.llm.passage_match import matching_spans
from orderloom.llm.passage_search import (
    dedup_contexts,
    holders_of,
    search_sources,
    with_probes,
)
from orderloom.llm.token_lists import (
    TOKEN_LISTS_SCHEMA,
    chunks_of,
    list_tokens,
    shared_tokens,
    explode_token_lists,
)
from orderloom.llm.words import HashSequences, find_words, rolling_hashes, shingles
from orderloom.operators.skew import join_lookup, prefilter

_WINDOWS_PER_BUCKET = 2**18
_TOKENS_PER_TASK = 2**19
_TOKENS_PER_STEP = 2**16
_TOKENS_PER_BUCKET = 2**20
_MIN_TOKEN_BUCKETS = 2**6
_CONTEXTS_PER_TILE = 2**11
_TILES_PER_BUCKET = 3
_MIN_TOKENS_PER_PASS = 2**26
# Token positions are relative to the chunk; ``base`` is the position of a document's first token.
_DOCUMENT_COLUMNS = [*DOC_KEY, "chunk", "base"]
_POSITION_SCHEMA = ", ".join(f"{name} bigint" for name in [*_DOCUMENT_COLUMNS, "start"])
_CONTEXT_SCHEMA = f"{_POSITION_SCHEMA}, anchor bigint, lead bigint, tokens binary"
_SOURCE_SCHEMA = (
    "chunk bigint, doc_rank bigint, anchor bigint, lead bigint, tokens binary"
)
_PASSAGES_TYPE = "array<struct<first_word: bigint, n_words: bigint, source_id: bigint>>"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for passage deduplication.

    A duplicate is a run of ``min_words`` words whose shingles meet the Jaccard ``similarity``
    threshold. The defaults allow one changed word in every 50. A duplicate exactly at the threshold
    gets too few of the ``n_hashes`` votes with probability at most ``miss_chance``; an exact
    duplicate gets every vote.
    """

    min_words: int = 50
    similarity: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 10
    miss_chance: float = 0.01

    @property
    def length(self) -> int:
        """The number of shingles in ``min_words`` words."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_votes(self) -> int:
        """The highest vote threshold within ``miss_chance`` by the binomial CDF (at least 1)."""
        n, p = self.n_hashes, self.similarity
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(cdf <= self.miss_chance for cdf in accumulate(pmf)))

    @property
    def n_probes(self) -> int:
        """The number of hash functions needed to overlap every subset of size ``min_votes``."""
        return self.n_hashes - self.min_votes + 1


def dedup_passages(
    docs: DataFrame,
    rule: PassageDedupConfig = PassageDedupConfig(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove passages from ``text`` that duplicate a passage in a document with a smaller id.

    Returns every row with ``n_words_removed`` and ``passages`` added. ``passages`` lists each
    removed passage's zero-based first word index, word count and an earlier ``source_id``.
    Matching ignores ASCII case and whitespace differences, and whitespace around a removed passage
    is preserved. Null, empty and short texts are unchanged. Null ids sort last. Rows with the same
    id, identical or not, are not deduplicated against each other, nor is a document against itself.
    """
    with small_buffers(docs.sparkSession):
        annotations = _find_duplicate_spans(docs, rule, chunk_bytes)
    annotated, annotation_col = join_annotations(docs, annotations)
    schema = f"text string, n_words_removed bigint, passages {_PASSAGES_TYPE}"
    remove_spans = batched_arrow_udf(partial(_cut, rule), schema)
    spans = F.col(annotation_col)["spans"]
    # Only serialize texts to the Python UDF if they have spans to remove.
    annotated = annotated.withColumn(
        annotation_col, remove_spans(F.when(spans.isNotNull(), F.col("text")), spans)
    )
    result = F.col(annotation_col).withField(
        "text", F.coalesce(F.col(annotation_col)["text"], "text")
    )
    return with_struct_fields(annotated, result).drop(annotation_col)


def _find_duplicate_spans(
    docs: DataFrame, rule: PassageDedupConfig, chunk_bytes: int
) -> DataFrame:
    """Find and materialize the sorted token ``spans`` of each document with duplicate passages."""
    chunks = store_chunks(select_keyed_texts(docs), chunk_bytes)
    n_words = chunks.agg(F.sum("n_words")).first()[0] or 0
    n_windows = 2 * rule.n_hashes * n_words / (rule.length + 1)
    build_requests = partial(_earliest_windows_in_chunk, rule)
    earliest_windows = exchange(
        chunks,
        build_requests,
        _earliest_windows_in_bucket,
        n_windows,
        _WINDOWS_PER_BUCKET,
    )
    schema = (
        f"{_POSITION_SCHEMA}, source_chunk bigint, source_centre bigint, lead bigint, n_tokens bigint, "
        "tokens binary, unanimous binary"
    )
    candidates = store(
        map_chunks_with_responses(
            chunks, [earliest_windows], partial(_candidates, rule), schema
        )
    )
    spans = store(_verify_candidates(candidates, chunks, rule))
    spans = spans.unionByName(
        store(_find_missed_exact_duplicates(candidates, spans, chunks, rule))
    )
    spans = spans.unionByName(
        _find_missed_near_duplicates(candidates, spans, chunks, rule, n_words)
    )

    bounds = ((F.col(name) - F.col("base")).alias(name) for name in ("start", "end"))
    sorted_spans = F.sort_array(F.collect_set(F.struct(*bounds, "source_id"))).alias(
        "spans"
    )
    return store(spans.groupBy(*DOC_KEY).agg(sorted_spans))


class _WindowIndex:
    """Index of a chunk's windows that tracks the earliest window for each MinHash."""

    def __init__(self, rule: PassageDedupConfig, chunk: Chunk):
        self.tokens = shingles(chunk.words, rule.shingle_words)
        self.windows = compact_windows(self.tokens, rule.length, rule.n_hashes)
        self.signatures, self.group = np.unique(
            self.windows.signature, return_inverse=True
        )
        ranks, dense_ranks = np.unique(
            chunk.docs["doc_rank"].to_numpy(), return_inverse=True
        )
        min_keys = np.full(len(self.signatures), 2**62)
        np.minimum.at(
            min_keys,
            self.group,
            dense_ranks[self.windows.owner] << 32 | self.windows.centre,
        )
        self.first_rank = ranks[min_keys >> 32]
        self.first_centre = min_keys % 2**32


def _earliest_windows_in_chunk(
    rule: PassageDedupConfig, chunk: Chunk
) -> tuple[np.ndarray, np.ndarray]:
    index = _WindowIndex(rule, chunk)
    return index.signatures, np.stack([index.first_rank, index.first_centre], axis=1)


def _earliest_windows_in_bucket(bucket: Bucket) -> np.ndarray:
    """Return the earliest window's document rank, chunk and centre as deltas from each entry.

    Most entries are already the earliest for their key, and their zero deltas compress well.
    """
    entries = np.stack(
        [bucket.values[:, 0], bucket.chunks, bucket.values[:, 1]], axis=1
    )
    dup_idx = np.flatnonzero(np.bincount(bucket.keys)[bucket.keys] > 1)
    dup_idx = dup_idx[np.lexsort((entries[dup_idx, 0], bucket.keys[dup_idx]))]
    is_run_start = run_start_mask(bucket.keys[dup_idx])
    deltas = np.zeros_like(entries)
    deltas[dup_idx] = (
        entries[dup_idx[is_run_start][np.cumsum(is_run_start) - 1]] - entries[dup_idx]
    )
    return deltas


def _candidates(
    rule: PassageDedupConfig, chunk: Chunk, answers: list[np.ndarray]
) -> pa.Table:
    """Build one token segment per run of candidates and source alignment."""
    index = _WindowIndex(rule, chunk)
    rank, source_chunk, centre = answers[0].reshape(-1, 3).T
    rank = rank + index.first_rank
    centre = centre + index.first_centre
    has_earlier_match = (
        rank[index.group] < chunk.docs["doc_rank"].to_numpy()[index.windows.owner]
    )
    run_windows, first, last = index.windows.where(has_earlier_match).runs_of(
        rule.length
    )
    window_idx = np.flatnonzero(has_earlier_match)[run_windows]
    windows, match_idx = index.windows.where(window_idx), index.group[window_idx]

    # Intervals from the same hash function never overlap, so coverage equals the vote count.
    votes = interval_coverage(first, last, len(index.tokens.values))
    candidate_starts = np.flatnonzero(votes >= rule.min_votes)
    first = np.searchsorted(candidate_starts, first)
    last = np.searchsorted(candidate_starts, last) - 1
    nonempty = first <= last
    windows, match_idx, first, last = (
        windows.where(nonempty),
        match_idx[nonempty],
        first[nonempty],
        last[nonempty],
    )

    run_id = candidate_starts[first] - first
    alignment = (
        centre[match_idx] - windows.centre,
        source_chunk[match_idx],
        rank[match_idx],
        run_id,
        windows.owner,
    )
    order = np.lexsort(alignment)
    group_starts = np.flatnonzero(
        run_start_mask(*(column[order] for column in alignment))
    )
    start = candidate_starts[np.minimum.reduceat(first[order], group_starts)]
    sizes = (
        candidate_starts[np.maximum.reduceat(last[order], group_starts)]
        + rule.length
        - start
    )
    windows, match_idx = (
        windows.where(order[group_starts]),
        match_idx[order[group_starts]],
    )
    positions = concat_ranges(start, sizes)
    offsets = lengths_to_offsets(sizes)
    return pa.table(
        {
            **{key: chunk.docs[key].take(windows.owner) for key in DOC_KEY},
            "chunk": np.full(len(start), chunk.id),
            "base": index.tokens.offsets[windows.owner],
            "start": start,
            "source_chunk": source_chunk[match_idx] + chunk.id,
            "source_centre": centre[match_idx],
            "lead": windows.centre - start,
            "n_tokens": sizes,
            "tokens": to_binary(
                index.tokens.values.astype(np.uint32)[positions], offsets
            ),
            "unanimous": to_binary(votes[positions] == rule.n_hashes, offsets),
        }
    )


def _verify_candidates(
    candidates: DataFrame, chunks: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Return spans that match their source, replicating hot source chunks to mitigate skew."""
    n_copies = F.ceil(F.sum("n_tokens") / _TOKENS_PER_TASK).alias("n_copies")
    copy_counts = store(candidates.groupBy("source_chunk").agg(n_copies))
    salt = F.pmod(F.xxhash64("chunk", "start"), "n_copies")
    salted = join_lookup(candidates, copy_counts, ["source_chunk"]).withColumn(
        "copy", salt
    )
    sources = chunks.join(copy_counts.toDF("chunk", "n_copies"), "chunk").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1))
    )

    def compare(stretches: pa.Table, source: pa.Table) -> pa.Table:
        return _compare_with_source(rule, stretches, Chunk.of(source))

    groups = salted.groupBy("source_chunk", "copy").cogroup(
        sources.groupBy("chunk", "copy")
    )
    return groups.applyInArrow(
        compare, f"{_POSITION_SCHEMA}, end bigint, source_id bigint"
    )


def _compare_with_source(
    rule: PassageDedupConfig, stretches: pa.Table, source: Chunk
) -> pa.Table:
    tokens = shingles(source.words, rule.shingle_words)
    sizes = stretches["n_tokens"].to_numpy()
    centre = stretches["source_centre"].to_numpy()
    candidate_tokens = from_binary(stretches["tokens"])[0].view(np.uint32)
    offsets = lengths_to_offsets(sizes)
    source_doc_idx = np.searchsorted(tokens.offsets, centre, side="right") - 1
    source_starts = centre - stretches["lead"].to_numpy()
    matches = [np.zeros((2, 0), np.int64)]
    for batch in slice_by_weight(sizes, _TOKENS_PER_STEP):
        positions = concat_ranges(source_starts[batch], sizes[batch])
        doc_idx = np.repeat(source_doc_idx[batch], sizes[batch])
        in_bounds = (tokens.offsets[doc_idx] <= positions) & (
            positions < tokens.offsets[doc_idx + 1]
        )
        batch_tokens = candidate_tokens[offsets[batch.start] : offsets[batch.stop]]
        # Pad positions outside the source document with complemented tokens to force a mismatch.
        source_tokens = np.where(
            in_bounds,
            tokens.values.take(positions, mode="clip").astype(np.uint32),
            ~batch_tokens,
        )
        spans = matching_spans(
            batch_tokens,
            source_tokens,
            lengths_to_offsets(sizes[batch]),
            rule.length,
            rule.similarity,
        )
        matches.append(np.array(spans) + offsets[batch.start])
    start, end = np.concatenate(matches, axis=1)
    row = np.searchsorted(offsets, start, side="right") - 1
    shift = stretches["start"].to_numpy()[row] - offsets[row]
    return pa.table(
        {
            **{name: stretches[name].take(row) for name in _DOCUMENT_COLUMNS},
            "start": start + shift,
            "end": end + shift,
            "source_id": source.docs["doc_rank"].take(source_doc_idx[row]),
        }
    )


def _find_missed_exact_duplicates(
    candidates: DataFrame, spans: DataFrame, chunks: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Find exact duplicates among candidates that got every vote but are not covered by spans."""
    groups = candidates.groupBy("chunk").cogroup(spans.groupBy("chunk"))
    schema = f"{_POSITION_SCHEMA}, signature bigint, digest bigint"
    uncovered = store(
        groups.applyInArrow(partial(_find_uncovered_subsequences, rule), schema)
    )
    schema = "doc_rank bigint, signature bigint, digests array<bigint>"
    windows = chunks.mapInArrow(partial(_window_digests, rule), schema)
    signatures = store(uncovered.select("signature").distinct())
    sources = store(
        join_lookup(windows, signatures, ["signature"], "left_semi")
        .select("doc_rank", F.explode("digests").alias("digest"))
        .groupBy("digest")
        .agg(F.min("doc_rank").alias("source_id"), F.max("doc_rank").alias("last_id"))
        .where(F.col("source_id") < F.col("last_id"))
    )
    return (
        join_lookup(uncovered, sources, ["digest"], "inner")
        .where(F.col("source_id") < F.col("doc_rank"))
        .select(
            *_DOCUMENT_COLUMNS,
            "start",
            (F.col("start") + rule.length).alias("end"),
            "source_id",
        )
    )


def _hash_subsequences(
    rule: PassageDedupConfig, tokens: HashSequences
) -> tuple[Windows, np.ndarray, HashSequences]:
    """Return the windows for one hash function, plus their subsequences' starts and digests."""
    truncated = tokens.values.astype(np.uint32).astype(np.uint64)
    windows = compact_windows(HashSequences(truncated, tokens.offsets), rule.length, 1)
    first, last = windows.starts_of(rule.length)
    starts = concat_ranges(first, last - first)
    digests = rolling_hashes(rehash(truncated, 0), rule.length)[starts].view(np.int64)
    return windows, starts, HashSequences(digests, lengths_to_offsets(last - first))


def _find_uncovered_subsequences(
    rule: PassageDedupConfig, stretches: pa.Table, spans: pa.Table
) -> pa.Table:
    sizes = stretches["n_tokens"].to_numpy()
    positions = concat_ranges(stretches["start"].to_numpy(), sizes)
    covered = (
        interval_coverage(
            spans["start"].to_numpy(), spans["end"].to_numpy(), positions.max() + 1
        )
        > 0
    )
    covered_cumsum = lengths_to_offsets(covered)
    n_covered = (
        covered_cumsum.take(positions + rule.length, mode="clip")
        - covered_cumsum[positions]
    )
    needs_check = from_binary(stretches["unanimous"])[0].view(bool) & (
        n_covered < rule.length
    )

    row_needs_check = segment_sums(needs_check, lengths_to_offsets(sizes)) > 0
    stretches, needs_check = (
        stretches.filter(row_needs_check),
        needs_check[row_needs_check.repeat(sizes)],
    )
    data, offsets = from_binary(stretches["tokens"])
    windows, starts, digests = _hash_subsequences(
        rule, HashSequences(data.view(np.uint32), offsets // 4)
    )
    is_selected = needs_check[starts]
    windows = windows.where(offsets_to_segment_ids(digests.offsets)[is_selected])
    shift = stretches["start"].to_numpy() - offsets[:-1] // 4
    return pa.table(
        {
            **{name: stretches[name].take(windows.owner) for name in _DOCUMENT_COLUMNS},
            "start": starts[is_selected] + shift[windows.owner],
            "signature": windows.signature.view(np.int64),
            "digest": digests.values[is_selected],
        }
    )


def _window_digests(
    rule: PassageDedupConfig, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in each_chunk(rows):
        windows, _, digests = _hash_subsequences(
            rule, shingles(chunk.words, rule.shingle_words)
        )
        yield pa.record_batch(
            {
                "doc_rank": chunk.docs["doc_rank"].take(windows.owner),
                "signature": windows.signature.view(np.int64),
                "digests": to_lists(*digests),
            }
        )


def _find_missed_near_duplicates(
    candidates: DataFrame,
    spans: DataFrame,
    chunks: DataFrame,
    rule: PassageDedupConfig,
    n_words: int,
) -> DataFrame:
    """Match candidates not covered by ``spans`` against earlier sources that share a MinHash.

    Each MinHash is keyed by its ``anchor``, the token that produced it. This avoids redundant work
    when several hash functions select the same token.
    """

    def apply_per_chunk(
        rows: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        groups = chunks.groupBy("chunk").cogroup(rows.groupBy("chunk"))
        return groups.applyInArrow(
            lambda chunk_row, group: func(rule, Chunk.of(chunk_row), group), schema
        )

    end = (F.col("start") + F.col("n_tokens") - rule.length + 1).alias("end")
    intervals = candidates.select("chunk", "start", end, F.lit(False).alias("is_cut"))
    intervals = intervals.union(spans.select("chunk", "start", "end", F.lit(True)))
    queries = store(
        apply_per_chunk(
            intervals, _build_query_contexts, f"{_CONTEXT_SCHEMA}, is_open binary"
        )
    )
    anchors = _aggregate_queries_by_anchor(queries)

    schema = "chunk bigint, doc_rank bigint, anchor bigint, centre bigint"
    centres = chunks.mapInArrow(partial(_iter_window_centres, rule), schema)
    centres = store(prefilter(centres, anchors, ["anchor"]))
    centres = store(
        join_lookup(centres, anchors.drop("n_asks"), ["anchor"], "inner")
        .where(F.col("doc_rank") < F.col("last_id"))
        .select("chunk", "centre")
    )
    sources = store(apply_per_chunk(centres, _build_source_contexts, _SOURCE_SCHEMA))
    return _match_queries(
        queries, sources, _compute_anchor_sizes(anchors, sources), rule, n_words
    )


def _aggregate_queries_by_anchor(asks: DataFrame) -> DataFrame:
    agg_exprs = F.count("*").alias("n_asks"), F.max("doc_rank").alias("last_id")
    return store(asks.groupBy("anchor").agg(*agg_exprs))


def _compute_anchor_sizes(query_stats: DataFrame, holders: DataFrame) -> DataFrame:
    source_counts = holders.groupBy("anchor").agg(F.count("*").alias("n_holders"))
    return store(query_stats.drop("last_id").join(source_counts, "anchor"))


def _match_queries(
    asks: DataFrame,
    holders: DataFrame,
    sizes: DataFrame,
    rule: PassageDedupConfig,
    n_words: int,
) -> DataFrame:
    """Find query spans that match a source with the same anchor, without comparing all pairs.

    Each query is first compared with a tile-sized sample of sources, which resolves spans that
    most sources would match. For skewed anchors with more sources than that, the query is then
    compared with the remaining sources that contain one of its probe tokens.
    """
    search = partial(
        _searched, rule=rule, pass_tokens=max(n_words, _MIN_TOKENS_PER_PASS)
    )
    n_parts = F.ceil(F.col("n_holders") / _CONTEXTS_PER_TILE).alias("n_parts")
    skewed_anchors = store(sizes.select("anchor", n_parts).where("n_parts > 1"))
    if skewed_anchors.isEmpty():
        return search(asks, holders, sizes)
    holders = join_lookup(holders, skewed_anchors, ["anchor"])
    part_id = F.pmod(F.xxhash64(*holders.columns), F.coalesce("n_parts", F.lit(1)))
    sizes = sizes.withColumn(
        "n_holders", F.least("n_holders", F.lit(_CONTEXTS_PER_TILE))
    )
    spans = search(asks, holders.where(part_id == 0), sizes)
    asks = join_lookup(asks, skewed_anchors, ["anchor"], "left_semi")
    return spans.union(
        search(*_repartition_by_probe(asks, holders.where(part_id > 0), spans, rule))
    )


def _repartition_by_probe(
    asks: DataFrame, holders: DataFrame, spans: DataFrame, rule: PassageDedupConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the unresolved queries, their sources and group sizes, rekeyed by anchor and probe.

    The share of text near a skewed anchor grows with the corpus. Tokens are therefore not exploded
    into rows, and only those that a query shares with an earlier source are materialized.
    """
    asks, holders = store(asks), store(holders)
    n_tokens = (asks.count() + holders.count()) * 2 * rule.length
    n_buckets = max(_MIN_TOKEN_BUCKETS, math.ceil(n_tokens / _TOKENS_PER_BUCKET))

    def build_token_lists(contexts: DataFrame) -> DataFrame:
        tokens = contexts.select("chunk", "doc_rank", "tokens")
        schema = f"{TOKEN_LISTS_SCHEMA}, last_id array<bigint>"
        return tokens.mapInArrow(partial(list_tokens, n_buckets), schema)

    def add_probes(
        contexts: DataFrame, facts: DataFrame, func: Callable[..., pa.Table]
    ) -> DataFrame:
        groups = contexts.groupBy("chunk").cogroup(facts.groupBy("chunk"))
        return store(
            groups.applyInArrow(func, f"{contexts.schema.toDDL()}, probe bigint")
        )

    query_tokens = build_token_lists(asks).select("bucket", "chunk", "token", "last_id")
    groups = query_tokens.groupBy("bucket").cogroup(
        build_token_lists(holders).drop("last_id").groupBy("bucket")
    )
    schema = f"{TOKEN_LISTS_SCHEMA}, is_asked boolean"
    shared = store(groups.applyInArrow(partial(shared_tokens, n_buckets), schema))
    shared_query_tokens = shared.where("is_asked")
    shared_source_tokens = shared.where("NOT is_asked").select(
        "bucket", "chunk", "token", "first_id"
    )
    spans_and_tokens = spans.select("chunk", "start", "end").unionByName(
        shared_query_tokens, allowMissingColumns=True
    )
    asks = add_probes(asks, spans_and_tokens, partial(_add_query_probes, rule))
    probes = asks.groupBy("anchor", "probe").agg(F.max("doc_rank").alias("last_id"))
    probes = probes.withColumn("bucket", F.col("probe") % n_buckets)
    groups = probes.groupBy("bucket").cogroup(shared_source_tokens.groupBy("bucket"))
    probe_chunks = groups.applyInArrow(
        chunks_of, "anchor bigint, probe bigint, chunk bigint"
    )
    holders = add_probes(holders, probe_chunks, holders_of)
    composite_key = F.xxhash64("anchor", "probe")
    asks, holders = (
        df.withColumn("anchor", composite_key).drop("probe") for df in (asks, holders)
    )
    duplicate_groups = holders.groupBy("anchor", "lead", "tokens")
    holders = store(duplicate_groups.agg(F.min("doc_rank").alias("doc_rank")))
    return (
        asks,
        holders,
        _compute_anchor_sizes(_aggregate_queries_by_anchor(asks), holders),
    )


def _add_query_probes(
    rule: PassageDedupConfig, asks: pa.Table, facts: pa.Table
) -> pa.Table:
    """Add probes to a chunk's queries. Each row of ``facts`` is a matched span or a token list."""
    spans, token_lists = (
        facts.filter(facts[name].is_valid()) for name in ("start", "token")
    )
    is_uncovered, offsets = from_binary(asks["is_open"])
    positions = concat_ranges(asks["start"].to_numpy(), np.diff(offsets))
    start = spans["start"].to_numpy()
    end = spans["end"].to_numpy()
    coverage = interval_coverage(
        start, end, max(positions.max(initial=0) + 1, end.max(initial=0))
    )
    is_uncovered = to_binary(
        is_uncovered.view(bool) & (coverage[positions] == 0), offsets
    )
    asks = asks.drop_columns("is_open").append_column("is_open", is_uncovered)
    return with_probes(
        asks, explode_token_lists(token_lists), rule.length, rule.similarity
    )


def _searched(
    asks: DataFrame,
    holders: DataFrame,
    sizes: DataFrame,
    rule: PassageDedupConfig,
    pass_tokens: int,
) -> DataFrame:
    """Search each anchor's cross product of queries and sources in tiles of bounded size.

    Identical sources are deduplicated, keeping the earliest. Contexts overlap, so they compress
    well in text order but poorly in a shuffle. Anchors are therefore processed in passes that
    shuffle about ``pass_tokens`` tokens, and each pass frees its shuffle data before the next.
    """
    n_rows, n_columns = (
        F.ceil(F.coalesce(name, F.lit(1)) / _CONTEXTS_PER_TILE)
        for name in ("n_asks", "n_holders")
    )
    multi_tile_anchors = store(sizes.where(n_rows * n_columns > 1))
    replicated_count = F.sum(F.col("n_asks") * n_columns + F.col("n_holders") * n_rows)
    n_contexts = sizes.agg(replicated_count).first()[0] or 0
    n_passes = 1 + n_contexts * 2 * rule.length // pass_tokens
    n_partitions = int(asks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        n_partitions, n_contexts // (n_passes * _TILES_PER_BUCKET * _CONTEXTS_PER_TILE)
    )

    def assign_tiles(
        rows: DataFrame,
        salt_col: str,
        n_parts: Column,
        replica_col: str,
        n_copies: Column,
    ):
        return (
            join_lookup(rows, multi_tile_anchors, ["anchor"])
            .withColumn(salt_col, F.pmod(F.xxhash64(*rows.columns), n_parts))
            .withColumn(replica_col, F.explode(F.sequence(F.lit(0), n_copies - 1)))
            .select(*rows.columns, F.xxhash64("anchor", "row", "column").alias("tile"))
            .withColumn("bucket", F.pmod("tile", F.lit(n_buckets)))
            .groupBy("bucket")
        )

    def search_bucket(asks: pa.Table, holders: pa.Table) -> pa.Table:
        row, start, end, source_id = search_sources(
            asks, holders, rule.length, rule.similarity
        )
        shift = asks["start"].to_numpy()[row]
        doc_columns = {name: asks[name].take(row) for name in _DOCUMENT_COLUMNS}
        bounds = {"start": start + shift, "end": end + shift}
        return pa.table({**doc_columns, **bounds, "source_id": source_id})

    def run_pass(pass_idx: int) -> DataFrame:
        in_pass = F.pmod("anchor", F.lit(n_passes)) == pass_idx
        sources = holders.where(in_pass).select("anchor", "lead", "tokens", "doc_rank")
        query_groups = assign_tiles(
            asks.where(in_pass), "row", n_rows, "column", n_columns
        )
        tiles = query_groups.cogroup(
            assign_tiles(sources, "column", n_columns, "row", n_rows)
        )
        return store(
            tiles.applyInArrow(
                search_bucket, f"{_POSITION_SCHEMA}, end bigint, source_id bigint"
            )
        )

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def _build_query_contexts(
    rule: PassageDedupConfig, chunk: Chunk, marks: pa.Table
) -> pa.Table:
    """Build contexts around the MinHash anchors of candidates not fully covered by matched spans."""
    tokens = shingles(chunk.words, rule.shingle_words)
    start, end, is_matched = (
        marks[name].to_numpy() for name in ("start", "end", "is_cut")
    )
    is_uncovered = (
        interval_coverage(start[is_matched], end[is_matched], len(tokens.values)) == 0
    )
    candidate_starts = np.flatnonzero(
        interval_coverage(start[~is_matched], end[~is_matched], len(tokens.values))
    )
    uncovered_cumsum = lengths_to_offsets(is_uncovered)
    candidate_starts = candidate_starts[
        uncovered_cumsum[candidate_starts + rule.length]
        > uncovered_cumsum[candidate_starts]
    ]
    is_run_start = run_start_mask(candidate_starts - np.arange(len(candidate_starts)))
    sizes = (
        candidate_starts[np.roll(is_run_start, -1)]
        + rule.length
        - candidate_starts[is_run_start]
    )
    positions = concat_ranges(candidate_starts[is_run_start], sizes)
    segments = HashSequences(tokens.values[positions], lengths_to_offsets(sizes))
    minhash_idx = window_centres(segments, rule.length, rule.n_probes)
    # A source may break ties differently, so every occurrence of a MinHash token is an anchor.
    keys = combine_hashes(offsets_to_segment_ids(segments.offsets), segments.values)
    centres = np.unique(positions[np.isin(keys, keys[minhash_idx])])
    contexts, positions, offsets = _extract_contexts(rule, chunk, tokens, centres)
    return contexts.append_column(
        "is_open", to_binary(is_uncovered[positions], offsets)
    )


def _iter_window_centres(
    rule: PassageDedupConfig, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in each_chunk(rows):
        tokens = shingles(chunk.words, rule.shingle_words)
        centres = window_centres(tokens, rule.length, rule.n_probes)
        doc_idx = offsets_to_segment_ids(np.searchsorted(centres, tokens.offsets))
        yield pa.record_batch(
            {
                "chunk": np.full(len(centres), chunk.id),
                "doc_rank": chunk.docs["doc_rank"].take(doc_idx),
                "anchor": tokens.values[centres].view(np.int64),
                "centre": centres,
            }
        )


def _build_source_contexts(
    rule: PassageDedupConfig, chunk: Chunk, centres: pa.Table
) -> pa.Table:
    tokens = shingles(chunk.words, rule.shingle_words)
    contexts = _extract_contexts(
        rule, chunk, tokens, np.sort(centres["centre"].to_numpy())
    )[0]
    return dedup_contexts(
        contexts.drop_columns(["text_hash", "base", "start"]), "anchor"
    )


def _extract_contexts(
    rule: PassageDedupConfig, chunk: Chunk, tokens: HashSequences, centres: np.ndarray
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Extract the segment spanning all subsequences that contain each centre.

    Returns the context table, the token positions and the segment offsets.
    """
    doc_idx = np.searchsorted(tokens.offsets, centres, side="right") - 1
    start = np.maximum(centres - rule.length + 1, tokens.offsets[doc_idx])
    sizes = np.minimum(centres + rule.length, tokens.offsets[doc_idx + 1]) - start
    positions = concat_ranges(start, sizes)
    offsets = lengths_to_offsets(sizes)
    columns = {
        **{key: chunk.docs[key].take(doc_idx) for key in DOC_KEY},
        "chunk": np.full(len(start), chunk.id),
        "base": tokens.offsets[doc_idx],
        "start": start,
        "anchor": tokens.values[centres].view(np.int64),
        "lead": centres - start,
        "tokens": to_binary(tokens.values.astype(np.uint32)[positions], offsets),
    }
    return pa.table(columns), positions, offsets


def _cut(rule: PassageDedupConfig, texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the sorted token spans from each text, merging overlapping or adjacent passages."""
    words = find_words(texts)
    text_offsets = from_binary(texts)[1]
    output_texts = texts.cast(pa.binary()).to_pylist()
    passages = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(spans.is_valid()):
        merged = []
        for span in spans[row].as_py():
            end = span["end"] + rule.shingle_words - 1
            if merged and span["start"] <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([span["start"], end, span["source_id"]])
        passages[row] = [
            (start, end - start, source_id) for start, end, source_id in merged
        ]
        word_starts, word_ends = np.array(merged)[:, :2].T + words.offsets[row]
        byte_starts, byte_ends = (
            words.starts[word_starts] - text_offsets[row],
            words.ends[word_ends - 1] - text_offsets[row],
        )
        text = output_texts[row]
        output_texts[row] = b"".join(
            text[a:b] for a, b in zip([0, *byte_ends], [*byte_starts, len(text)])
        )
    passage_type = pa.struct(
        [(name, pa.int64()) for name in ("first_word", "n_words", "source_id")]
    )
    return to_struct(
        text=pa.array(output_texts, pa.binary()).view(pa.string()),
        n_words_removed=np.array(
            [sum(size for _, size, _ in doc_passages) for doc_passages in passages],
            np.int64,
        ),
        passages=pa.array(passages, pa.list_(passage_type)),
    )
