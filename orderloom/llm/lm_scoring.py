"""Score documents with a deleted-interpolation n-gram model trained on the corpus itself.

Maximum-likelihood estimates of all orders are interpolated with weights that depend on context
frequency (Jelinek and Mercer, 1980). The weights are fitted by leave-one-out estimation: each
training document is subtracted from the counts and predicted from the remaining documents.

All n-grams are counted without pruning. Counts stay on the executors; the driver only collects
corpus totals and a bounded-size summary used to fit the weights.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    combine_hashes,
    count_within_segments,
    lengths_to_offsets,
    segment_sums,
)
from orderloom.llm.chunks import (
    CHUNK_BYTES,
    Bucket,
    Chunk,
    exchange,
    store_chunks,
    map_chunks_with_responses,
)
from orderloom.llm.frames import store
from orderloom.llm.interpolation import Events, fit_weights
from orderloom.llm.words import HashSequences

_START, _END = 1, 2


class _CorpusStats(NamedTuple):
    """Document count, token count and vocabulary size of the training corpus."""

    n_docs: int
    n_tokens: int
    n_distinct: int


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 3, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Train an n-gram model on rows that are not ``held_out`` and score every row's full text.

    Text is tokenized into words, with ASCII letters lowercased, followed by an end-of-sequence
    token. Null or empty text yields only that token. Returns one row per input row with:

    - ``doc_id`` and ``held_out``, where null is treated as false;
    - ``n_tokens``, ``n_known`` (tokens seen in training) and the corpus's ``train_tokens``;
    - ``base_score``, the log10 probability under a unigram baseline with add-one smoothing;
    - ``score``, the log10 probability under the model, and its per-token ``perplexity``.

    Out-of-vocabulary words share one outcome. With no training rows, every score is 0. Duplicate
    rows are counted and scored separately. IDs are only passed through, so they may be null.
    """
    input_docs = docs.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "text"
    )
    chunks = store_chunks(input_docs, chunk_bytes)
    doc_lengths = chunks.select(F.inline("docs")).withColumn(
        "n_tokens", F.col("n_words") + 1
    )
    is_training = ~F.col("held_out")
    total_tokens, n_train_docs, n_train_tokens = doc_lengths.agg(
        F.sum("n_tokens"),
        F.count_if(is_training),
        F.sum(F.when(is_training, F.col("n_tokens"))),
    ).first()
    ngram_counts = [
        exchange(
            chunks,
            partial(_training_counts, length),
            _sum_bucket_counts,
            total_tokens or 0,
        )
        for length in range(1, order + 1)
    ]
    vocab_sizes = ngram_counts[0].select("bucket", "n_filled_keys").distinct()
    corpus = _CorpusStats(
        n_train_docs,
        n_train_tokens or 0,
        vocab_sizes.agg(F.sum("n_filled_keys")).first()[0] or 0,
    )
    weights = _fit_interpolation_weights(chunks, ngram_counts, corpus)
    schema = (
        f"{input_docs.drop('text').schema.toNullable().toDDL()}, n_tokens bigint, n_known bigint, "
        "train_tokens bigint, base_score double, score double"
    )
    scored_docs = map_chunks_with_responses(
        chunks, ngram_counts, partial(_score, corpus, weights), schema
    )
    return scored_docs.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _fit_interpolation_weights(
    chunks: DataFrame, ngram_counts: list[DataFrame], corpus: _CorpusStats
) -> np.ndarray:
    estimate_cols = [f"share_{order}" for order in range(len(ngram_counts) + 1)]

    def summarize_chunk(chunk: Chunk, answers: list[np.ndarray]) -> pa.Table:
        cells, event_counts, estimate_sums = _leave_one_out_events(
            corpus, chunk, answers
        ).summary()
        return pa.table(
            [cells, event_counts, *estimate_sums.astype(float)],
            ["cell", "size", *estimate_cols],
        )

    schema = ", ".join(
        ["cell bigint, size bigint", *(f"{name} double" for name in estimate_cols)]
    )
    cells = map_chunks_with_responses(
        chunks, ngram_counts, summarize_chunk, schema
    ).groupBy("cell")
    summary = store(
        cells.agg(*(F.sum(name).alias(name) for name in ["size", *estimate_cols]))
    )
    cells, event_counts, *estimate_sums = map(
        np.asarray, summary.toArrow().sort_by("cell").columns
    )
    return fit_weights(cells, event_counts, np.array(estimate_sums))


def _ngrams(words: HashSequences) -> Iterator[HashSequences]:
    """For n = 1, 2, ..., yield the n-gram hash ending at each token, padding with start tokens."""
    offsets = lengths_to_offsets(words.lengths + 1)
    ngrams = tokens = np.insert(words.values, words.offsets[1:], _END)
    while True:
        yield HashSequences(ngrams, offsets)
        ngrams = combine_hashes(_lag_values(ngrams, offsets, _START), tokens)


def _lag_values(values: np.ndarray, offsets: np.ndarray, fill_value: int) -> np.ndarray:
    """Lag values by one token, using ``fill_value`` at the start of each document."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _training_mask(chunk: Chunk) -> np.ndarray:
    held_out = chunk.docs["held_out"].to_numpy(zero_copy_only=False)
    return np.repeat(~held_out, chunk.words.lengths + 1)


def _training_counts(length: int, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Return all distinct n-grams in the chunk and their counts in its training documents."""
    ngrams = next(islice(_ngrams(chunk.words), length - 1, None)).values
    keys, counts = np.unique(ngrams, return_counts=True)
    held_out_keys, held_out_counts = np.unique(
        ngrams[~_training_mask(chunk)], return_counts=True
    )
    counts[np.searchsorted(keys, held_out_keys)] -= held_out_counts
    return keys, counts[:, None]


def _sum_bucket_counts(bucket: Bucket) -> np.ndarray:
    totals = np.zeros(bucket.keys.max() + 1, np.int64)
    np.add.at(totals, bucket.keys, bucket.values[:, 0])
    return totals[bucket.keys, None]


def _lookup_ngram_counts(chunk: Chunk, answers: list[np.ndarray]) -> np.ndarray:
    """Return the corpus count of the n-gram ending at each token, with one row per order."""
    return np.array(
        [
            counts[np.unique(ngrams.values, return_inverse=True)[1]]
            for counts, ngrams in zip(answers, _ngrams(chunk.words))
        ]
    )


def _build_events(
    counts: np.ndarray, offsets: np.ndarray, corpus: _CorpusStats
) -> Events:
    """Build interpolation events, deriving context counts from lower-order n-gram counts.

    Every token except the end token has a successor, so a context's count equals its n-gram count.
    """
    context_counts = np.empty_like(counts)
    context_counts[0] = corpus.n_tokens
    for order, lower_order_counts in enumerate(counts[:-1], start=1):
        context_counts[order] = _lag_values(lower_order_counts, offsets, corpus.n_docs)
    return Events.of(counts, context_counts, corpus.n_distinct + 1)


def _leave_one_out_events(
    corpus: _CorpusStats, chunk: Chunk, answers: list[np.ndarray]
) -> Events:
    """Build events for training tokens, excluding each token's own document from the counts."""
    is_training = _training_mask(chunk)
    lengths = chunk.words.lengths + 1
    lengths = lengths[is_training[lengths_to_offsets(lengths)[:-1]]]
    counts = _lookup_ngram_counts(chunk, answers).compress(is_training, 1)
    offsets = lengths_to_offsets(lengths)
    for order_counts, ngrams in zip(counts, _ngrams(chunk.words)):
        order_counts -= count_within_segments(ngrams.values[is_training], offsets)
    n_remaining_tokens = corpus.n_tokens - np.repeat(lengths, lengths)
    return _build_events(
        counts,
        offsets,
        corpus._replace(n_docs=corpus.n_docs - 1, n_tokens=n_remaining_tokens),
    )


def _score(
    corpus: _CorpusStats, weights: np.ndarray, chunk: Chunk, answers: list[np.ndarray]
) -> pa.Table:
    counts = _lookup_ngram_counts(chunk, answers)
    offsets = lengths_to_offsets(chunk.words.lengths + 1)
    baseline_probs = (counts[0] + 1) / (corpus.n_tokens + corpus.n_distinct + 1)
    interpolated_probs = _build_events(counts, offsets, corpus).probabilities(weights)
    return pa.table(
        {
            "doc_id": chunk.docs["doc_id"],
            "held_out": chunk.docs["held_out"],
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(counts[0] > 0, offsets),
            "train_tokens": np.full(len(chunk.docs), corpus.n_tokens),
            "base_score": segment_sums(np.log10(baseline_probs), offsets),
            "score": segment_sums(np.log10(interpolated_probs), offsets),
        }
    )
