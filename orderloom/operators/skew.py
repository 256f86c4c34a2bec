"""Skew-aware joins for data in which a hot key holds a large share of the rows.

All broadcast data is either size-checked first or bounded by construction.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from orderloom.functions.columns import column
from orderloom.settings import broadcast_limit, skew_threshold_rows
from orderloom.sources.scratch import materialize

BYTES_PER_VALUE = 16
NUM_PARTS = "_num_parts"

_HEAVY_KEY_SLOTS = 2**22
_KEYS_PER_FILTER_WORD = 12
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def total_bytes(schema: StructType) -> Column:
    """Return an aggregate estimating the columns' uncompressed size, using actual string lengths."""
    row_size = F.lit(BYTES_PER_VALUE * len(schema)).cast("bigint")
    for field in schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_size += F.coalesce(
                F.octet_length(column(field.name).cast("string")), F.lit(0)
            )
    return F.coalesce(F.sum(row_size), F.lit(0))


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` and return whether their estimated size is within the broadcast limit."""
    return rows.agg(total_bytes(rows.schema)).first()[0] <= broadcast_limit(
        rows.sparkSession
    )


@dataclass(frozen=True)
class HeavyKeys:
    """The hot keys of a DataFrame: those with too many rows for a single task.

    Keys are stored as 22-bit hashes, so the set is small enough to broadcast however many there
    are. Hash collisions are harmless: they only route a non-skewed key through skew handling.
    """

    keys: Sequence[str]
    slots: DataFrame

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> "HeavyKeys | None":
        """Detect hot keys by counting the rows per key. Return None if there are none."""
        spark = rows.sparkSession
        num_parts = F.ceil(F.count("*") / skew_threshold_rows(spark)).alias(NUM_PARTS)
        slots = (
            rows.groupBy(_key_hash(keys).alias("hash"))
            .agg(num_parts)
            .where(F.col(NUM_PARTS) > 1)
            .groupBy(F.pmod("hash", F.lit(_HEAVY_KEY_SLOTS)).alias("_slot"))
            .agg(F.max(NUM_PARTS).alias(NUM_PARTS))
            .toArrow()
        )
        return cls(keys, spark.createDataFrame(slots)) if len(slots) else None

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``NUM_PARTS``, the number of tasks that a row's key needs; null if it is not hot."""
        join_condition = F.pmod(_key_hash(self.keys), F.lit(_HEAVY_KEY_SLOTS)) == F.col(
            "_slot"
        )
        return rows.join(F.broadcast(self.slots), join_condition, "left").drop("_slot")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into rows with non-skewed keys and rows with hot keys, in that order."""
        marked = self.mark(rows)
        is_unskewed = F.isnull(NUM_PARTS)
        return marked.where(is_unskewed).drop(NUM_PARTS), marked.where(
            ~is_unskewed
        ).drop(NUM_PARTS)


@dataclass(frozen=True)
class _BloomFilter:
    """A blocked Bloom filter stored as a table of 64-bit words. Each key sets three bits of one."""

    words: DataFrame
    may_hold: Column

    @classmethod
    def of(cls, keys_df: DataFrame, keys: Sequence[str]) -> "_BloomFilter | None":
        """Build a filter, or return None if there are too many keys for the broadcast limit."""
        key_hash = _key_hash(keys)
        num_words = broadcast_limit(keys_df.sparkSession) // (2 * BYTES_PER_VALUE)
        num_keys = keys_df.agg(F.approx_count_distinct(key_hash)).first()[0]
        if num_keys >= num_words * _KEYS_PER_FILTER_WORD:
            return None
        word_index = F.pmod(key_hash, F.lit(num_words))
        mask = F.lit(0)
        for shift in (40, 46, 52):
            bit_index = F.shiftright(key_hash, shift).cast("int")
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
            )
        words = keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        return cls(
            words,
            (word_index == words["_word"]) & (words["_bits"].bitwiseAND(mask) == mask),
        )

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return rows.join(F.broadcast(self.words), self.may_hold, "left_semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return rows.join(F.broadcast(self.words), self.may_hold, "left_anti")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    join_condition = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table with one row per key, using null-safe equality.

    A small lookup is broadcast. Otherwise hot keys are salted, and only the lookup rows
    for those keys are replicated for every salt. ``lookup`` is read twice, so materialize
    it first. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup):
        return join_null_safe(rows, F.broadcast(lookup), keys, how)
    return _join_salted(rows, lookup, keys, how)


def join_wide_rows(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows that are expensive to shuffle to a materialized lookup too large to broadcast.

    Only rows that pass a Bloom filter on the lookup's keys are shuffled, with hot keys salted;
    the rest bypass the join. If there are too many keys for a filter, all rows are shuffled.
    The lookup must have one row per key. The join is null-safe; ``how`` is ``inner`` or ``left``.
    """
    bloom_filter = _BloomFilter.of(lookup, keys)
    if bloom_filter is None:
        return _join_salted(rows, lookup, keys, how)
    joined = _join_salted(bloom_filter.passed(rows), lookup, keys, how)
    if how == "inner":
        return joined
    null_columns = (
        F.lit(None).cast(field.dataType)
        for field in lookup.schema
        if field.name not in keys
    )
    return joined.union(bloom_filter.stopped(rows).select("*", *null_columns))


def prefilter(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter rows before expensive work, keeping at least those whose key is in ``keys_df``.

    Uses a Bloom filter to avoid shuffling ``rows``, or a semi-join if the filter would exceed the
    broadcast limit. Callers do an exact join later, so false positives only affect performance.
    """
    if bloom_filter := _BloomFilter.of(keys_df, keys):
        return bloom_filter.passed(rows)
    return join_lookup(
        rows, materialize(keys_df.select(*keys).distinct()), keys, "left_semi"
    )


def _join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    hot_keys = HeavyKeys.find(rows, keys)
    if hot_keys is None:
        return join_null_safe(rows, lookup, keys, how)
    num_salts = F.coalesce(NUM_PARTS, F.lit(1))
    # Salt by input partition id: it spreads even identical rows and is stable across task retries.
    salted = hot_keys.mark(rows).withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = hot_keys.mark(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = join_null_safe(
        salted.drop(NUM_PARTS), replicated.drop(NUM_PARTS), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(column, keys))
