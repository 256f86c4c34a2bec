"""Detect benchmark contamination by finding short benchmark items in long documents.

Containment is the fraction of an item's distinct shingles that occur in a document. Min-hashes
estimate Jaccard similarity rather than containment, and the two are related through the set
sizes. So, as in Zhu et al., "LSH Ensemble" (2016), items are partitioned by size, and each
partition uses as many min-hashes as its sizes require. Documents are split into windows sized to
each partition, so recall does not drop for long documents. Candidate document-item pairs that
share a min-hash are then verified against their full shingle sets.

The item index is broadcast in size-limited blocks. The first block is searched in the pass that
produces the output, so a single-block benchmark costs one scan and no shuffle. Each additional
block costs another scan, and its matches are joined back to the documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    rehash,
    to_lists,
    to_struct,
)
from orderloom.llm.frames import (
    DOC_KEY,
    evaluate_once,
    doc_key,
    batched_arrow_udf,
    join_annotations,
    store,
    with_struct_fields,
)
from orderloom.llm.words import (
    WITHOUT_PUNCTUATION,
    HashSequences,
    to_sorted_sets,
    find_words,
    shingles,
)
from orderloom.operators.skew import total_bytes
from orderloom.settings import broadcast_limit

_SIZE_RATIO = 2
_WINDOW_RATIO = 2
_MIN_WINDOW = 8
_FILTER_BITS_PER_KEY = 6
# A shingle takes 8 bytes for as few as 2 bytes of text; a min-hash plus its item index takes 12.
_INDEX_BYTES_PER_TEXT_BYTE = 4
_INDEX_BYTES_PER_HASH = 12


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for flagging documents that contain at least ``share`` of an item's shingles.

    For a pair exactly at that threshold, the false negative rate is at most ``miss_chance``,
    wherever the shingles occur in the document. ASCII case and punctuation are ignored.
    """

    share: float = 0.5
    shingle_words: int = 5
    miss_chance: float = 1e-5

    def hashes_needed(self, item_size: int, window_size: int) -> int:
        """Return the number of min-hashes needed to meet ``miss_chance`` at the given sizes."""
        # A shared shingle is the minimum of both sets if it is the minimum of their union.
        collision_prob = self.share * item_size / (item_size + window_size)
        return math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Add ``contaminated``, ``containment`` and ``leaked_items`` to every row of ``docs``.

    ``benchmark`` has an integer ``item_id`` and a ``text``. ``leaked_items`` lists the items that
    meet the ``rule.share`` threshold, sorted by id, each with its exact containment.
    ``containment`` is the maximum of these, or 0. Items shorter than a shingle are matched as whole
    phrases. Texts that are null or have no words never match, on either side. Items are
    deduplicated, and a null item id is reported as null. Duplicate documents and null document ids
    get no special treatment.
    """
    first_block, *other_blocks = _blocks(benchmark, rule)
    if not other_blocks:
        return _with_contamination_columns(docs, _find_leaked_items(first_block, rule))
    matches = reduce(
        DataFrame.union,
        (_materialize_leaks(docs, block, rule) for block in other_blocks),
    )
    annotations = store(
        matches.groupBy(*DOC_KEY).agg(F.collect_set("item").alias("items"))
    )
    joined, annotation_col = join_annotations(docs, annotations)
    leaks = F.concat(
        _find_leaked_items(first_block, rule),
        F.coalesce(F.col(annotation_col)["items"], F.array()),
    )
    return _with_contamination_columns(joined, leaks).drop(annotation_col)


def _with_contamination_columns(df: DataFrame, leaks: Column) -> DataFrame:
    def summarize(leaked_items: Column) -> Column:
        return F.struct(
            (F.size(leaked_items) > 0).alias("contaminated"),
            F.coalesce(F.array_max(leaked_items["containment"]), F.lit(0.0)).alias(
                "containment"
            ),
            leaked_items.alias("leaked_items"),
        )

    return with_struct_fields(
        df, evaluate_once(F.sort_array(F.array_distinct(leaks)), summarize)
    )


def _blocks(benchmark: DataFrame, rule: ContainmentConfig) -> Iterator[DataFrame]:
    """Split the items into enough blocks to keep each block's index within the broadcast limit."""
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    text_bytes, n_items = items.agg(total_bytes(items.schema), F.count("*")).first()
    index_bytes = _INDEX_BYTES_PER_TEXT_BYTE * text_bytes
    index_bytes += _INDEX_BYTES_PER_HASH * n_items * rule.hashes_needed(1, _MIN_WINDOW)
    n_blocks = max(
        1, min(n_items, math.ceil(index_bytes / broadcast_limit(items.sparkSession)))
    )
    for block_id in range(n_blocks):
        yield items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )


def _find_leaked_items(block: DataFrame, rule: ContainmentConfig) -> Column:
    """Return a column listing the block's items found in each row's ``text``."""
    return_type = "array<struct<item_id: bigint, containment: double>>"
    return batched_arrow_udf(_ItemIndex(block.toArrow(), rule).search, return_type)(
        "text"
    )


def _materialize_leaks(
    docs: DataFrame, block: DataFrame, rule: ContainmentConfig
) -> DataFrame:
    """Materialize one row per document and leaked ``item``, so that the index can be freed."""
    matches = docs.select(*doc_key(), _find_leaked_items(block, rule).alias("items"))
    return store(matches.select(*DOC_KEY, F.explode("items").alias("item")))


class _ItemIndex:
    """An index of item shingle sets and min-hashes, partitioned by shingle width and set size."""

    def __init__(self, items: pa.Table, rule: ContainmentConfig):
        self._share = rule.share
        self._ids = items["item_id"].combine_chunks()
        words = find_words(items["text"], WITHOUT_PUNCTUATION).hashes()
        widths = np.minimum(words.lengths, rule.shingle_words)
        self._partitions: dict[int, list[_SizePartition]] = {}
        for width in np.unique(widths[widths > 0]).tolist():
            sets = to_sorted_sets(shingles(words, width))
            item_indices = np.flatnonzero(widths == width)
            size_bins = np.ceil(np.emath.logn(_SIZE_RATIO, sets.lengths[item_indices]))
            self._partitions[width] = [
                _SizePartition(sets, item_indices[size_bins == b], rule)
                for b in np.unique(size_bins)
            ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the items that meet the containment threshold for each text."""
        words = find_words(texts, WITHOUT_PUNCTUATION).hashes()
        leaks = []
        for width, partitions in self._partitions.items():
            sequences = shingles(words, width)
            for partition in partitions:
                leaks += [
                    leak
                    for leak in partition.measure(sequences)
                    if leak[2] >= self._share
                ]
        leaks = np.array(
            sorted(leaks), [("text", int), ("item", int), ("containment", float)]
        )
        items = to_struct(
            item_id=self._ids.take(leaks["item"]), containment=leaks["containment"]
        )
        return to_lists(
            items, np.searchsorted(leaks["text"], np.arange(len(texts) + 1))
        )


class _SizePartition:
    """An inverted index from min-hashes to items of similar size."""

    def __init__(self, sets: HashSequences, items: np.ndarray, rule: ContainmentConfig):
        sizes = sets.lengths[items]
        self._items = items
        self._sets = HashSequences(
            sets.values[concat_ranges(sets.offsets[items], sizes)],
            lengths_to_offsets(sizes),
        )
        self._window = max(_MIN_WINDOW, _WINDOW_RATIO * int(sizes.max()))
        n_hashes = rule.hashes_needed(sizes.min(), self._window)
        self._factors = (
            rehash(np.arange(n_hashes, dtype=np.uint64), 0).astype(np.uint32) | 1
        )

        min_hashes = self._min_hashes(self._sets.values, self._sets.offsets[:-1])
        keys = np.concatenate([self._keys(*entry) for entry in enumerate(min_hashes)])
        order = np.argsort(keys)
        self._index = keys[order]
        self._holders = (order % len(items)).astype(np.int32)
        self._sieve = None

    def measure(self, sequences: HashSequences) -> Iterator[tuple[int, int, float]]:
        """Yield (text index, item index, exact containment) for every candidate pair."""
        text_indices, item_indices = np.divmod(
            self._candidates(sequences), len(self._items)
        )
        unique_texts, group_starts = np.unique(text_indices, return_index=True)
        for text_idx, group in zip(
            unique_texts.tolist(), np.split(item_indices, group_starts[1:])
        ):
            text_shingles = np.sort(
                sequences.values[
                    sequences.offsets[text_idx] : sequences.offsets[text_idx + 1]
                ]
            )
            starts = self._sets.offsets[group]
            sizes = self._sets.lengths[group]
            item_shingles = self._sets.values[concat_ranges(starts, sizes)]
            is_match = (
                text_shingles.take(
                    np.searchsorted(text_shingles, item_shingles), mode="clip"
                )
                == item_shingles
            )
            scores = np.add.reduceat(is_match, lengths_to_offsets(sizes)[:-1]) / sizes
            yield from (
                (text_idx, item, score)
                for item, score in zip(self._items[group], scores)
            )

    def _candidates(self, sequences: HashSequences) -> np.ndarray:
        """Return ``text_idx * n_items + item_idx`` wherever a window and item share a min-hash."""
        n_windows = -(-sequences.lengths // self._window)
        text_indices = offsets_to_segment_ids(lengths_to_offsets(n_windows))
        starts = sequences.offsets[text_indices] + self._window * concat_ranges(
            0, n_windows
        )
        prefilter = self._low_bits()
        probe_texts = []
        keys = []
        for hash_idx, min_hashes in enumerate(
            self._min_hashes(sequences.values, starts)
        ):
            candidates = np.flatnonzero(
                prefilter.take(min_hashes & (len(prefilter) - 1))
            )
            probe_texts.append(text_indices[candidates])
            keys.append(self._keys(hash_idx, min_hashes[candidates]))
        keys = np.concatenate(keys)
        hit_starts = np.searchsorted(self._index, keys)
        n_hits = np.searchsorted(self._index, keys, side="right") - hit_starts
        item_indices = self._holders[concat_ranges(hit_starts, n_hits)]
        return np.unique(
            np.repeat(np.concatenate(probe_texts), n_hits) * len(self._items)
            + item_indices
        )

    def _low_bits(self) -> np.ndarray:
        """Return a prefilter on the indexed hashes' low bits that avoids most binary searches."""
        if self._sieve is None:
            bits = min(24, len(self._index).bit_length() + _FILTER_BITS_PER_KEY)
            self._sieve = np.zeros(2**bits, bool)
            self._sieve[self._index % 2**bits] = True
        return self._sieve

    def _min_hashes(
        self, values: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        truncated = values.astype(np.uint32)
        for multiplier in self._factors:
            yield np.minimum.reduceat(truncated * multiplier, starts)

    @staticmethod
    def _keys(hash_idx: int, min_hashes: np.ndarray) -> np.ndarray:
        return min_hashes.astype(np.int64) | hash_idx << 32
