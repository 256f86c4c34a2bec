"""Corpus-wide lookups for every word position, without creating a Spark row per position.

The corpus is materialized once as *chunks*: rows that pack the words of several whole documents.
To look up its n-grams or windows, a chunk sends one request per distinct key to a hash bucket. A
task aggregates each bucket's requests from all chunks and returns responses in the same order.

Spark shuffles one packed row per chunk and bucket. Both are bounded in size, and since keys are
deduplicated within a chunk, even the hottest key adds only one entry per chunk to its bucket.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    factorize,
    from_binary,
    lengths_to_offsets,
    run_start_mask,
    to_binary,
    to_lists,
)
from orderloom.llm.frames import small_buffers, store
from orderloom.llm.words import LOWER_CASE, HashSequences, find_words

CHUNK_BYTES = 2**22

_DOCUMENT_OVERHEAD_BYTES = 64


class Chunk(NamedTuple):
    """A group of documents: their non-text columns and hashes of their ASCII-lowercased words."""

    id: int
    docs: pa.RecordBatch
    words: HashSequences

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table) -> "Chunk":
        """Deserialize the first row of a chunk table."""
        docs = pa.RecordBatch.from_struct_array(row["docs"][0].values)
        offsets = lengths_to_offsets(docs["n_words"].to_numpy())
        byte_planes = pa.decompress(
            row["words"][0].as_buffer(), 4 * offsets[-1], "zstd"
        )
        word_ids = (
            np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.ravel().view(np.int32)
        )
        vocabulary = np.frombuffer(row["vocabulary"][0].as_buffer(), np.uint64)
        return cls(
            row["chunk"][0].as_py(), docs, HashSequences(vocabulary[word_ids], offsets)
        )


class Bucket(NamedTuple):
    """The entries sent to a bucket, each with a zero-based key id, values and a source chunk id."""

    keys: np.ndarray
    values: np.ndarray
    chunks: np.ndarray


def store_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Materialize tokenized ``text`` and other columns, about ``chunk_bytes`` of text per row."""

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(
            _split_into_chunks(batches, chunk_bytes), itemgetter(0)
        ):
            combined = pa.Table.from_batches(part for _, part in parts).combine_chunks()
            yield from map(_build_chunk_row, combined.to_batches())

    fields = f"{docs.drop('text').schema.toNullable().toDDL()}, n_words bigint"
    schema = (
        f"docs array<struct<{fields}>>, n_words bigint, vocabulary binary, words binary"
    )
    chunks = docs.mapInArrow(pack_chunks, schema).withColumn(
        "chunk", F.monotonically_increasing_id()
    )
    with small_buffers(docs.sparkSession):
        return store(chunks)


def exchange(
    chunks: DataFrame,
    request_fn: Callable[[Chunk], tuple[np.ndarray, np.ndarray]],
    response_fn: Callable[[Bucket], np.ndarray],
    max_entries: float,
    entries_per_bucket: int = 2**20,
) -> DataFrame:
    """Shuffle requests to buckets and materialize the responses for ``map_chunks_with_responses``.

    ``request_fn`` returns a chunk's sorted distinct hashes and one row of integers per hash;
    ``max_entries`` estimates their total across all chunks. ``response_fn`` receives a bucket of
    up to roughly ``entries_per_bucket`` entries and returns one row of integers per entry.

    Each output row also records how many keys in its bucket were sent with a nonzero value.
    """
    n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, math.ceil(max_entries / entries_per_bucket))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in each_chunk(batches):
            keys, values = request_fn(chunk)
            bucket_ids = ((keys >> 32) * n_buckets >> 32).astype(np.int64)
            starts = np.flatnonzero(run_start_mask(bucket_ids))
            offsets = np.append(starts, len(keys))
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[starts],
                    "chunk": np.full(len(starts), chunk.id),
                    "keys": to_binary(keys, offsets),
                    "values": _to_varints(values, offsets),
                }
            )

    def build_responses(requests: pa.Table) -> pa.Table:
        key_bytes, offsets = from_binary(requests["keys"])
        keys = factorize(key_bytes.view(np.uint64))[1]
        offsets = offsets // 8
        values = _from_varints(requests["values"]).reshape(len(keys), -1)
        responses = response_fn(
            Bucket(keys, values, np.repeat(requests["chunk"], np.diff(offsets)))
        )
        n_nonzero_keys = np.count_nonzero(np.bincount(keys[values.any(axis=1)]))
        return pa.table(
            {
                "bucket": requests["bucket"],
                "chunk": requests["chunk"],
                "n_filled_keys": np.full(len(requests), n_nonzero_keys),
                "answers": _to_varints(responses, offsets),
            }
        )

    requests = chunks.mapInArrow(
        build_requests, "bucket bigint, chunk bigint, keys binary, values binary"
    )
    schema = "bucket bigint, chunk bigint, n_filled_keys bigint, answers binary"
    with small_buffers(chunks.sparkSession):
        return store(requests.groupBy("bucket").applyInArrow(build_responses, schema))


def map_chunks_with_responses(
    chunks: DataFrame,
    exchanges: list[DataFrame],
    map_fn: Callable[[Chunk, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each chunk and its responses: a flat, key-ordered array per exchange."""
    n_exchanges = len(exchanges)
    tagged_dfs = [df.withColumn("exchange", F.lit(i)) for i, df in enumerate(exchanges)]
    responses = reduce(DataFrame.union, tagged_dfs)

    def map_chunk(row: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("bucket")
        decoded_responses = [
            _from_varints(
                responses.filter(pc.equal(responses["exchange"], i))["answers"]
            )
            for i in range(n_exchanges)
        ]
        return map_fn(Chunk.of(row), decoded_responses)

    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(map_chunk, schema)
    )


def each_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Lazily deserialize each row of a chunk table."""
    return (Chunk.of(batch[i:]) for batch in batches for i in range(len(batch)))


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (chunk id, batch slice) pairs. A chunk may span several batches."""
    bytes_seen = 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _DOCUMENT_OVERHEAD_BYTES
        )
        offsets = bytes_seen + lengths_to_offsets(sizes)
        chunk_ids = offsets[:-1] // chunk_bytes
        bytes_seen = offsets[-1]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(chunk_ids)), len(batch)]
        ):
            yield chunk_ids[start], batch[start:end]


def _build_chunk_row(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = find_words(docs["text"], LOWER_CASE).hashes()
    vocabulary, word_ids = factorize(words.values)
    # The high bytes of the word ids are mostly zero and compress well when stored contiguously.
    byte_planes = word_ids.view(np.uint8).reshape(-1, 4).T.tobytes()
    docs = docs.drop_columns("text").append_column("n_words", pa.array(words.lengths))
    return pa.record_batch(
        {
            "docs": to_lists(docs.to_struct_array(), np.array([0, len(docs)])),
            "n_words": [len(word_ids)],
            "vocabulary": [vocabulary.tobytes()],
            "words": [pa.compress(byte_planes, "zstd", asbytes=True)],
        }
    )


def _to_varints(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each row range as a binary value (7 bits per byte, high continuation bit)."""
    values = rows.astype(np.uint64).ravel()
    lengths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary(data, byte_offsets[offsets * rows.shape[1]])


def _from_varints(column: pa.ChunkedArray) -> np.ndarray:
    data = np.append(from_binary(column)[0], np.uint8(0))
    last_positions = np.flatnonzero(data[:-1] < 128)
    values = data[last_positions].astype(np.int64)
    pending = np.flatnonzero(data[last_positions - 1] > 127)
    lookback = 1
    while len(pending):
        values[pending] = (
            values[pending] << 7 | data[last_positions[pending] - lookback] & 127
        )
        lookback += 1
        pending = pending[data[last_positions[pending] - lookback] > 127]
    return values
