"""Find the tokens that queries share with earlier documents, without one Spark row per token.

Each chunk partitions the distinct tokens of its contexts into buckets, with one row of arrays per
bucket. Most tokens occur in a single document and are filtered out by their bucket's task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    factorize,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    to_lists,
)
from orderloom.llm.frames import MAX_RANK
from orderloom.llm.passage_search import count_tokens

TOKEN_STATS_COLUMNS = ("token", "n_holders", "first_id", "n_doubles")
TOKEN_LISTS_SCHEMA = ", ".join(
    [
        "bucket bigint, chunk bigint",
        *(f"{name} array<bigint>" for name in TOKEN_STATS_COLUMNS),
    ]
)


def list_tokens(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert each batch of contexts to ``TOKEN_LISTS_SCHEMA`` rows plus a ``last_id`` array."""
    return (_collect_token_lists(counts, n_buckets) for counts in count_tokens(batches))


def shared_tokens(n_buckets: int, asked: pa.Table, held: pa.Table) -> pa.Table:
    """Filter a bucket's lists to tokens that occur in both a query and an earlier document.

    Query rows (``is_asked``) get document statistics aggregated across all chunks. Rows from
    ``held`` keep their per-chunk statistics.
    """
    asked = explode_token_lists(asked)
    held = explode_token_lists(held).select(["chunk", *TOKEN_STATS_COLUMNS])
    tokens, codes = factorize(np.concatenate([asked["token"], held["token"]]))
    query_codes, doc_codes = np.split(codes, [len(asked)])
    n_holders = np.zeros_like(tokens)
    n_doubles = np.zeros_like(tokens)
    first_id = np.full_like(tokens, MAX_RANK)
    last_id = np.full_like(tokens, -MAX_RANK - 1)
    np.add.at(n_holders, doc_codes, held["n_holders"].to_numpy())
    np.minimum.at(first_id, doc_codes, held["first_id"].to_numpy())
    np.maximum.at(n_doubles, doc_codes, held["n_doubles"].to_numpy())
    np.maximum.at(last_id, query_codes, asked["last_id"].to_numpy())

    totals = (
        values[query_codes] for values in (tokens, n_holders, first_id, n_doubles)
    )
    query_stats = pa.table(
        [asked["chunk"], *totals], names=["chunk", *TOKEN_STATS_COLUMNS]
    )
    query_stats = _collect_token_lists(
        query_stats.filter(first_id[query_codes] < asked["last_id"].to_numpy()),
        n_buckets,
    )
    held = _collect_token_lists(
        held.filter(held["first_id"].to_numpy() < last_id[doc_codes]), n_buckets
    )
    token_lists = pa.Table.from_batches([query_stats, held])
    return token_lists.append_column(
        "is_asked", pa.array(np.arange(len(token_lists)) < len(query_stats))
    )


def chunks_of(probes: pa.Table, held: pa.Table) -> pa.Table:
    """Join a bucket's ``probes`` to every ``chunk`` that contains them before their ``last_id``."""
    probes = probes.sort_by("probe")
    held = explode_token_lists(held)
    probe_tokens = probes["probe"].to_numpy()
    tokens = held["token"].to_numpy()
    starts = np.searchsorted(probe_tokens, tokens)
    counts = np.searchsorted(probe_tokens, tokens, side="right") - starts
    probes = probes.take(concat_ranges(starts, counts))
    held = held.take(offsets_to_segment_ids(lengths_to_offsets(counts)))
    pairs = probes.select(["anchor", "probe"]).append_column("chunk", held["chunk"])
    return pairs.filter(held["first_id"].to_numpy() < probes["last_id"].to_numpy())


def explode_token_lists(token_lists: pa.Table) -> pa.Table:
    """Explode the list columns into one row per token, keeping its ``chunk``."""
    names = [field.name for field in token_lists.schema if pa.types.is_list(field.type)]
    columns = {name: token_lists[name].combine_chunks() for name in names}
    chunk = token_lists["chunk"].take(columns["token"].value_parent_indices())
    return pa.table(
        {"chunk": chunk, **{name: column.flatten() for name, column in columns.items()}}
    )


def _collect_token_lists(
    token_stats: pa.RecordBatch | pa.Table, n_buckets: int
) -> pa.RecordBatch:
    columns = {name: token_stats[name].to_numpy() for name in token_stats.schema.names}
    chunk = columns.pop("chunk")
    bucket = columns["token"] % n_buckets
    order = np.lexsort((bucket, chunk))
    starts = np.flatnonzero(run_start_mask(chunk[order], bucket[order]))
    first_rows = order[starts]
    offsets = np.append(starts, len(order))
    list_columns = {
        name: to_lists(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[first_rows], "chunk": chunk[first_rows], **list_columns}
    )
