from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.arrays import lengths_to_offsets
from orderloom.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from orderloom.llm.similarity_sketch import sketch
from orderloom.llm.words import HashSequences
from tests.helpers import assert_same_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_expected_sql,
    documents,
    replace_random_words,
    lower_words,
    random_text,
    ngrams,
)


def brute_force_near_dedup(texts, threshold_pct):
    doc_words = [lower_words(text) for text in texts]
    shingles = [
        set(ngrams(words, min(5, len(words)))) if words else set()
        for words in doc_words
    ]
    group_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        intersection = len(shingles[i] & shingles[j])
        union = len(shingles[i] | shingles[j])
        if union and 100 * intersection >= threshold_pct * union:
            merged_ids = (group_ids[i], group_ids[j])
            group_ids = [
                min(merged_ids) if group_id in merged_ids else group_id
                for group_id in group_ids
            ]
    return [
        (i, len(shingles[i]), group_id, i == group_id)
        for i, group_id in enumerate(group_ids)
    ]


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    hashes = (
        np.random.default_rng(size).integers(0, 2**63, (200, size)).astype(np.uint64)
    )
    offsets = lengths_to_offsets(np.full(200, size // 3 * 2))
    left, right = (
        sketch(HashSequences(subset.ravel(), offsets), 128)
        for subset in (hashes[:, : size // 3 * 2], hashes[:, size // 3 :])
    )
    assert left.max() < 2**64 - 1
    similarity = (left == right).mean(axis=1)
    assert similarity.mean() == pytest.approx(1 / 3, abs=0.01)
    assert similarity.std() < 1.15 * np.sqrt(2 / 9 / 128)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_expected_sql("near_duplicate_groups", sample_dir)
    assert_same_rows(queries.near_dedup(spark, sample_dir), expected)


def test_splitting_large_buckets_preserves_duplicate_groups(spark, without_broadcasts):
    rng = Random(0)
    base_text = random_text(90, 1)
    shared_prefix = random_text(60, 2)
    boundary_words = random_text(104, 3).split()
    texts = [replace_random_words(base_text, rng.randint(0, 3), rng) for _ in range(70)]
    texts += [replace_random_words(text, 1, rng) for text in texts[:40]]
    texts += [f"{shared_prefix} {random_text(12, 100 + n)}" for n in range(40)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:89]).upper().replace("É", "é"),
        " ".join(boundary_words[16:]),
    ]
    texts += 2 * EDGE_CASE_TEXTS
    rng.shuffle(texts)
    config = NearDedupConfig(similarity=0.85, band_size=1, block_documents=6)
    result = near_duplicate_groups(documents(spark, enumerate(texts)), config)
    assert_same_rows(result, brute_force_near_dedup(texts, 85))


def test_keeps_one_row_per_duplicate_group(spark):
    long_text = random_text(100_000, 1)
    other_text = random_text(30, 2)
    rows = [
        (5, long_text),
        (5, long_text),
        (9, long_text + " end"),
        (None, long_text),
        (9, other_text),
        (None, "alone"),
    ]
    rows += [(1, None), (2, ""), (2, "")]
    docs = documents(spark, rows).withColumns(
        {"node": F.lit("mine"), "text_hash": F.lit("mine")}
    )
    expected = [(*row, "mine", "mine") for row in [rows[0], *rows[4:]]]
    assert_same_rows(drop_near_duplicates(docs), expected)


def test_empty_table(spark):
    assert values(near_duplicate_groups(documents(spark, []))) == []
