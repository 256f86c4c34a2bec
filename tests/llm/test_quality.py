from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.boosted_trees import BoostingConfig, fit_boosted_trees
from orderloom.llm.quality import score_quality, train_quality_model
from orderloom.llm.text_statistics import text_statistics
from orderloom.sources.facts import create_local_df
from tests.helpers import assert_same_rows, physical_plan, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_expected_sql,
    documents,
    random_text,
    ngrams,
    split_words,
)

LABELS = "doc_id bigint, quality int"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text("aé#😀  \n\r", max_size=50),
        min_size=1,
    )
)
def test_statistics_match_python_reference(texts):
    stats = text_statistics(pa.array(texts, pa.string()))
    for i, text in enumerate(text or "" for text in texts):
        words, lines = split_words(text), [
            line for line in text.split("\n") if split_words(line)
        ]
        counts = Counter(ngrams(words, 3))
        repeat_starts = [
            start for start, gram in enumerate(ngrams(words, 3)) if counts[gram] > 1
        ]
        expected = {
            "n_words": len(words),
            "word_chars": len("".join(words)),
            "n_symbols": text.count("#"),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(
                {start + offset for start in repeat_starts for offset in range(3)}
            ),
            "n_distinct_words": len(set(words)),
        }
        assert {name: stats[name][i] for name in expected} == expected


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.uniform(-3, 3, (3000, 3))
    non_monotonic = features[:, :2] + 2 * np.sin(3 * features[:, :2])
    labels = non_monotonic[:, 0] - non_monotonic[:, 1] + features[:, 2] ** 2 > 3

    def score_deltas(feature_index, model):
        rows = features[:40].repeat(50, axis=0)
        rows[:, feature_index] = np.tile(np.linspace(-3, 3, 50), 40)
        return np.diff(model.probability(rows).reshape(40, 50))

    model = fit_boosted_trees(
        features, labels, np.array([1, -1, 0]), BoostingConfig(n_trees=25)
    )
    assert (
        score_deltas(0, model).min() >= -1e-12 and score_deltas(1, model).max() <= 1e-12
    )
    assert score_deltas(2, model).min() < -0.01 < 0.01 < score_deltas(2, model).max()
    assert np.mean((model.probability(features) > 0.5) == labels) > 0.8
    unconstrained_model = fit_boosted_trees(
        features, labels, np.zeros(3, int), BoostingConfig(n_trees=25)
    )
    assert score_deltas(0, unconstrained_model).min() < -0.01


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.quality_rules(spark, sample_dir).drop("kept", "quality_score")
    assert_same_rows(result, run_expected_sql("text_statistics", sample_dir))


def test_predicts_held_out_labels_without_shuffle(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(
        docs, train_quality_model(docs, labels.where("doc_id % 3 > 0"))
    )
    plan = physical_plan(scored.where("kept"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    held_out = scored.join(labels, "doc_id").where("doc_id % 3 = 0 AND NOT base_failed")
    assert (
        np.mean([pred == label for pred, label in values(held_out, "kept", "quality")])
        > 0.96
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(50, 1)),
        (20, random_text(49, 2)),
    ]
    rows += [(21, random_text(200_000, 3))] + [(22, "to and fro " * 40)] * 2
    docs = documents(spark, rows).withColumns(
        {"kept": F.lit("mine"), "quality": F.lit("mine")}
    )
    labels = create_local_df(
        spark, [(21, 1), (21, 1), (None, 0), (3, None), (77, 0)], LABELS
    )
    scored = score_quality(docs, train_quality_model(docs, labels))
    expected = [(doc_id, doc_id in (None, 21), "mine") for doc_id, _ in rows]
    assert_same_rows(scored.select("doc_id", "kept", "quality"), expected)


def test_applies_only_base_rules_without_labels(spark):
    empty_df = documents(spark, [])
    model = train_quality_model(empty_df, create_local_df(spark, [], LABELS))
    assert values(score_quality(empty_df, model)) == []
    scored = score_quality(
        documents(spark, [(1, random_text(60, 1)), (2, "short")]), model
    )
    assert values(scored, "kept", "quality_score") == [(True, 0.5), (False, 0.5)]
