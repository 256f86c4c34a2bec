"""Exact and near-duplicate line removal across a corpus.

Two lines within edit distance ``k`` become equal after deleting at most ``k`` characters from each.
Candidate pairs are found by joining on the hashes of these deletion variants, then verified by
edit distance (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007).

Three optimizations keep the join small without losing matches:

- Exact duplicates are removed first, keeping the earliest occurrence.
- ``k`` edits leave at least one of a line's ``k + 1`` segments intact. A line that shares no
  segment with another line has no near-duplicates, so no variants are generated for it.
- Deletion positions determine which lines sharing a variant are within the edit threshold. Each
  line is paired only with the earliest of those, regardless of how many there are.
"""

from collections.abc import Iterator
from itertools import product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_lists,
    to_strings,
)
from orderloom.llm.frames import (
    DOC_KEY,
    batched_arrow_udf,
    join_annotations,
    select_keyed_texts,
    store,
    attach_texts,
)
from orderloom.llm.words import WORD_CHARACTER
from orderloom.operators.skew import join_lookup

_LINE_KEY = [*DOC_KEY, "line_no"]
_VARIANTS_PER_BATCH = 2**19
_INVERSE_BASE = pow(GOLDEN_RATIO_64, -1, 2**64)


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 0
) -> DataFrame:
    """Remove lines from ``text`` within ``max_edits`` of any earlier line, even a removed one.

    Lines are split on line feeds and ordered by document, then position, so duplicates within a
    document are also removed. An edit inserts, deletes or substitutes one code point; a line of
    length ``n`` has about ``n ** max_edits`` variants. By default lines of any length are compared;
    if ``min_near_chars`` is set, shorter lines are only matched exactly.

    All rows are returned, with ``n_lines_removed`` added. Lines without words are always kept,
    null text stays null, and text with all lines removed becomes empty. Duplicate rows count as
    one document: they get the same result and are not deduplicated against each other. Null IDs
    sort last.
    """
    lines = select_keyed_texts(docs).select(
        *DOC_KEY, F.posexplode(_split_lines()).alias("line_no", "line")
    )
    line_index = store(
        lines.where(F.col("line").rlike(WORD_CHARACTER))
        .withColumn("length", F.length("line"))
        .select(
            F.struct(*_LINE_KEY).alias("place"),
            F.unhex(F.md5("line")).alias("digest"),
            F.when(F.col("length") >= min_near_chars, _segment_keys(max_edits)).alias(
                "segments"
            ),
        )
    )
    annotated_lines = join_lookup(
        line_index, _find_first_occurrences(line_index, "digest"), ["digest"]
    )
    is_duplicate = F.coalesce(F.col("earliest") < F.col("place"), F.lit(False))
    duplicates = annotated_lines.where(is_duplicate).select("place")
    if max_edits:
        segments = annotated_lines.where(~is_duplicate).select(
            "place", F.explode("segments").alias("segment")
        )
        candidates = join_lookup(
            segments,
            _find_duplicate_keys(segments, "segment"),
            ["segment"],
            "left_semi",
        )
        duplicates = duplicates.union(
            _find_near_duplicates(_lookup_lines(docs, candidates), max_edits)
        )

    annotated_docs, annotation_col = join_annotations(
        docs, _build_line_masks(duplicates)
    )
    mask = F.col(annotation_col)["mask"]
    retained_lines = F.filter(
        _split_lines(), lambda _, line_no: ~F.get(mask, line_no).eqNullSafe(True)
    )
    return annotated_docs.withColumns(
        {
            "text": F.when(mask.isNull(), F.col("text")).otherwise(
                F.array_join(retained_lines, "\n")
            ),
            "n_lines_removed": F.coalesce(
                F.col(annotation_col)["n_marked"], F.lit(0)
            ).cast("bigint"),
        }
    ).drop(annotation_col)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the edit distance is at most ``max_edits``, in time linear in the length."""
    if not max_edits or left == right:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + skip_left :],
            right[prefix_len + skip_right :],
            max_edits - 1,
        )
        for skip_left, skip_right in ((1, 1), (1, 0), (0, 1))
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _segment_keys(max_edits: int) -> Column:
    """Hash the line's segments and any substrings that could match a shorter line's segments."""
    blocking_keys, n_segments = [], max_edits + 1
    for length_diff, segment in product(range(max_edits + 1), range(n_segments)):
        length = F.col("length") - length_diff
        start, end = (
            (length * (boundary / n_segments)).cast("int")
            for boundary in (segment, segment + 1)
        )
        # At least one intact segment has no more edits on each side than segments on that side.
        n_before, n_after = segment, max_edits - segment
        for shift in range(
            max(-n_before, length_diff - n_after),
            min(n_before, length_diff + n_after) + 1,
        ):
            substring = F.substring("line", start + shift + 1, end - start)
            blocking_keys.append(F.xxhash64(length, F.lit(segment), substring))
    return F.array_distinct(F.array(*blocking_keys))


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return store(df.groupBy(key).count().where(F.col("count") > 1).select(key))


def _find_first_occurrences(df: DataFrame, key: str) -> DataFrame:
    """Return the position of each duplicated key's first occurrence as ``earliest``."""
    key_stats = df.groupBy(key).agg(
        F.min("place").alias("earliest"), F.count("*").alias("count")
    )
    return store(key_stats.where(F.col("count") > 1).drop("count"))


def _build_line_masks(line_keys: DataFrame) -> DataFrame:
    """Build a boolean mask of the given lines for each document, ending at the last flagged line."""
    line_numbers = F.col("numbers")

    def build_mask_segment(line_no: Column, index: Column) -> Column:
        prev_line_no = F.coalesce(F.get(line_numbers, index - 1), F.lit(-1))
        return F.array_append(
            F.array_repeat(F.lit(False), line_no - prev_line_no - 1), True
        )

    grouped = line_keys.select("place.*").groupBy(*DOC_KEY)
    return store(
        grouped.agg(F.sort_array(F.collect_set("line_no")).alias("numbers")).select(
            *DOC_KEY,
            F.flatten(F.transform(line_numbers, build_mask_segment)).alias("mask"),
            F.size(line_numbers).alias("n_marked"),
        )
    )


def _lookup_lines(docs: DataFrame, line_keys: DataFrame) -> DataFrame:
    selected_lines = F.zip_with(
        _split_lines(), "mask", lambda line, is_selected: F.when(is_selected, line)
    )
    lines = attach_texts(docs, _build_line_masks(line_keys)).select(
        *DOC_KEY, F.posexplode(selected_lines).alias("line_no", "line")
    )
    return store(lines.dropna().select(F.struct(*_LINE_KEY).alias("place"), "line"))


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Given distinct ``lines``, return the keys of those within ``max_edits`` of an earlier one."""
    candidate_pairs = _find_earliest_matches(
        _find_shared_variants(_generate_variant_runs(lines, max_edits)), max_edits
    )

    def verify_pairs(left_lines: pa.Array, right_lines: pa.Array) -> pa.Array:
        pairs = zip(to_strings(left_lines), to_strings(right_lines))
        return pa.array(
            [is_within_edit_distance(left, right, max_edits) for left, right in pairs]
        )

    match_lines = lines.toDF("partner", "partner_line")
    line_pairs = join_lookup(
        candidate_pairs.join(lines, "place"), match_lines, ["partner"], "inner"
    )
    return line_pairs.where(
        batched_arrow_udf(verify_pairs, "boolean")("line", "partner_line")
    ).select("place")


def _find_earliest_matches(variants: DataFrame, max_edits: int) -> DataFrame:
    """For each variant, pair its line with the earliest line it matches within ``max_edits``.

    A deletion position (``gaps``) shared by both lines is one substitution; any other is one
    insertion. Lines are therefore grouped by each subset of their deletion positions and by the
    number of deletions outside that subset.
    """

    def select_subset(bitmask: int) -> Column:
        return F.filter("gaps", lambda _, index: F.getbit(F.lit(bitmask), index) == 1)

    subsets = F.array_distinct(F.array(*map(select_subset, range(2**max_edits))))
    exploded = variants.withColumn("both", F.explode(subsets))
    join_keys = ["variant", "both", "others"]
    lookup = exploded.withColumn("others", F.size("gaps") - F.size("both"))
    lookup = store(lookup.groupBy(*join_keys).agg(F.min("place").alias("partner")))
    probes = exploded.withColumn(
        "others", F.explode(F.sequence(F.lit(0), max_edits - F.size("gaps")))
    )
    matches = join_lookup(probes, lookup, join_keys, "inner")
    return (
        matches.where(F.col("partner") < F.col("place"))
        .select("place", "partner")
        .distinct()
    )


def _find_shared_variants(runs: DataFrame) -> DataFrame:
    """Return every occurrence of a repeated ``variant``, with its deletion positions in ``gaps``."""
    # Deleting either of two adjacent equal characters gives the same variant; don't count it as a match.
    run_hashes = runs.select(F.explode(F.array_distinct("hashes")).alias("variant"))
    variants = runs.select(
        "place", "gaps", F.posexplode("hashes").alias("step", "variant")
    )
    last_index = F.size("gaps") - 1
    deletion_positions = F.transform(
        "gaps", lambda pos, i: pos + F.when(i == last_index, F.col("step")).otherwise(0)
    )
    shared_variants = join_lookup(
        variants, _find_duplicate_keys(run_hashes, "variant"), ["variant"], "left_semi"
    )
    return store(
        shared_variants.select("place", "variant", deletion_positions.alias("gaps"))
    )


def _generate_variant_runs(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per run of variant hashes in each line's ``_deletion_neighbourhood``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, n_variants = [], 0
            for row_index, line in enumerate(to_strings(batch["line"])):
                char_codes = (
                    np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64) + 1
                )
                for deletion_positions, hashes in _deletion_neighbourhood(
                    char_codes, max_edits
                ):
                    if n_variants > _VARIANTS_PER_BATCH:
                        yield _runs_to_batch(batch["place"], runs)
                        runs, n_variants = [], 0
                    runs.append((row_index, deletion_positions, hashes))
                    n_variants += len(hashes)
            yield _runs_to_batch(batch["place"], runs)

    key_type = lines.schema["place"].dataType.simpleString()
    return lines.mapInArrow(
        generate_batches, f"place {key_type}, gaps array<int>, hashes array<bigint>"
    )


def _runs_to_batch(line_keys: pa.Array, runs: list[tuple]) -> pa.RecordBatch:
    row_indices, deletion_positions, hashes = zip(*runs)
    offsets = lengths_to_offsets(np.array([len(run) for run in hashes]))
    return pa.record_batch(
        {
            "place": line_keys.take(pa.array(row_indices)),
            "gaps": pa.array(deletion_positions, pa.list_(pa.int32())),
            "hashes": to_lists(np.concatenate(hashes).view(np.int64), offsets),
        }
    )


def _deletion_neighbourhood(
    char_codes: np.ndarray, max_deletions: int, deletion_positions: tuple[int, ...] = ()
) -> Iterator[tuple[tuple[int, ...], np.ndarray]]:
    """Yield polynomial hashes of the line and all variants with up to ``max_deletions`` deletions.

    Hashes are yielded in runs, each with the deletion positions of its first variant. The last
    deletion position advances by one for each subsequent variant in the run.
    """
    terms = char_codes * np.cumprod(
        np.full(len(char_codes), GOLDEN_RATIO_64, np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    if not deletion_positions:
        yield (), prefix_sums[-1:]
    start = deletion_positions[-1] if deletion_positions else 0
    yield (*deletion_positions, start), (
        prefix_sums[:-1] + (prefix_sums[-1] - prefix_sums[1:]) * _INVERSE_BASE
    )[start:]
    if max_deletions > 1:
        for i in range(start, len(char_codes)):
            yield from _deletion_neighbourhood(
                np.delete(char_codes, i), max_deletions - 1, (*deletion_positions, i)
            )
