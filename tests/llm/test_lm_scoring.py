import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.interpolation import COUNT_LEVELS, Events, fit_weights
from orderloom.llm.lm_scoring import score_documents
from tests.helpers import assert_same_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_expected_sql,
    documents,
    lower_words,
    ngrams,
)

START, END = "start of text", "end of text"


def trigrams(text):
    return ngrams([START, START, *lower_words(text), END], 3)


def reference_events(grams, train_texts, vocab_size):
    """Build reference Events by counting n-grams and their contexts in plain Python."""
    train_grams = [
        gram[skip:]
        for text in train_texts
        for gram in trigrams(text)
        for skip in range(3)
    ]
    gram_counts = Counter(train_grams)
    context_counts = Counter(gram[:-1] for gram in train_grams)
    return Events.of(
        np.array([[gram_counts[gram[skip:]] for gram in grams] for skip in (2, 1, 0)]),
        np.array(
            [[context_counts[gram[skip:-1]] for gram in grams] for skip in (2, 1, 0)]
        ),
        vocab_size,
    )


def test_recovers_known_mixture_weights():
    rng = np.random.default_rng(0)
    components = np.vstack([np.full(50, 1 / 50), rng.dirichlet(np.full(50, 0.2), 2)])
    mixtures = {
        2 * COUNT_LEVELS + 1: [0.2, 0.7, 0.1],
        2 * COUNT_LEVELS + 5: [0.1, 0.3, 0.6],
    }
    samples = [
        rng.choice(50, 100_000, p=mixture @ components) for mixture in mixtures.values()
    ]
    events = Events(
        np.repeat(list(mixtures), 100_000), components[:, np.concatenate(samples)]
    )
    weights = fit_weights(*events.summary())
    assert weights[:, list(mixtures)].T == pytest.approx(
        np.array([*mixtures.values()]), abs=0.02
    )
    assert (
        weights.sum(axis=0) == pytest.approx(1)
        and not weights[2, : 2 * COUNT_LEVELS].any()
    )


def test_matches_leave_one_out_reference_and_probabilities_sum_to_one(spark):
    rng = Random(0)
    phrases = ["the cat", "The dog sat", "on the mat", "é", "and then", "a b c d"]
    texts = [
        " ".join(rng.choices([*phrases, f"rare{n}"], k=n)) for n in range(30)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (5, texts[5]), (None, "the cat sat")]
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 4]
    vocab = [
        *{gram[-1] for text in train_texts for gram in trigrams(text)},
        "never seen",
    ]
    leave_one_out_events = [
        reference_events(
            trigrams(text), train_texts[:i] + train_texts[i + 1 :], len(vocab)
        )
        for i, text in enumerate(train_texts)
    ]
    weights = fit_weights(
        *Events(*map(np.hstack, zip(*leave_one_out_events))).summary()
    )

    def compute_probs(grams):
        return reference_events(grams, train_texts, len(vocab)).probabilities(weights)

    for context in [(START, START), ("on", "the"), ("new", "the"), ("the", "new")]:
        assert compute_probs(
            [(*context, word) for word in vocab]
        ).sum() == pytest.approx(1)
    docs = documents(spark, rows).withColumns(
        {"n_words": F.lit("mine"), "score": F.lit("mine")}
    )
    scored = score_documents(docs, F.col("doc_id") % 4 == 0, chunk_bytes=300)
    expected = [
        (doc_id, float(np.log10(compute_probs(trigrams(text))).sum()))
        for doc_id, text in rows
    ]
    assert_same_rows(scored.select("doc_id", "score"), expected)


def test_query_matches_reference_sql_and_beats_unigrams_on_held_out_docs(
    spark, sample_dir
):
    rows = queries.lm_scoring(spark, sample_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows], run_expected_sql("unigram_scores", sample_dir)
    )
    assert all(math.isfinite(row.score) and row.score < 0 for row in rows)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_empty_training_set(spark):
    assert values(score_documents(documents(spark, []), F.lit(False), order=1)) == []
    scored = score_documents(
        documents(spark, [(1, "a b " * 100_000)]), F.lit(True), order=2
    )
    assert values(scored) == [(1, True, 200_001, 0, 0, 0.0, 0.0, 1.0)]
