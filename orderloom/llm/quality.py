"""Quality filtering with two heuristic rules and a boosted tree classifier on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import to_struct
from orderloom.llm.boosted_trees import BoostingConfig, BoostedTrees, fit_boosted_trees
from orderloom.llm.frames import batched_arrow_udf, with_struct_fields
from orderloom.llm.text_statistics import STATISTICS, text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each feature is (numerator, denominator, monotonic constraint on the score):
# 1 for increasing, -1 for decreasing, 0 for unconstrained.
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_stops", "n_words", 0),
)

_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Train the classifier on ``labels``: ``quality`` is 1 for a good ``doc_id``, 0 for a bad one.

    At most ``max_examples`` labelled documents are sampled by id hash. Only their statistics are
    collected to the driver. Labels with nulls are dropped, conflicting labels resolve to the
    minimum, and duplicate rows count once. Without labels the model scores all texts 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min(F.col("quality").cast("int")).alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    stats_udf = batched_arrow_udf(
        lambda texts: to_struct(**text_statistics(texts)), _STATISTICS_SCHEMA
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    doc_stats = (
        with_struct_fields(labelled_docs, stats_udf("text")).drop("text").distinct()
    )
    examples = doc_stats.orderBy(*doc_stats.columns).limit(max_examples).toArrow()
    features = _build_features({name: examples[name].to_numpy() for name in STATISTICS})
    monotonic_constraints = np.array([constraint for _, _, constraint in FEATURES])
    return fit_boosted_trees(
        features, examples["quality"].to_numpy() > 0, monotonic_constraints, boosting
    )


def score_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Add the text's ``STATISTICS``, ``base_failed``, ``quality_score`` and ``kept`` to each row.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts), or
    if over half of its words are in repeated trigrams. It is kept if it passes both rules and
    scores at least ``min_score``. Each row is scored independently on its full text, without a
    shuffle, so null ids and duplicate rows need no special handling.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        stats = text_statistics(texts)
        base_failed = stats["n_words"] < MIN_WORDS
        base_failed |= (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
        )
        score = model.probability(_build_features(stats))
        is_kept = ~base_failed & (score >= min_score)
        return to_struct(
            **stats, base_failed=base_failed, quality_score=score, kept=is_kept
        )

    output_schema = (
        f"{_STATISTICS_SCHEMA}, base_failed boolean, quality_score double, kept boolean"
    )
    return with_struct_fields(
        docs, batched_arrow_udf(score_batch, output_schema)("text")
    )


def _build_features(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack(
        [
            stats[numerator] / (np.maximum(stats[denominator], 1) if denominator else 1)
            for numerator, denominator, _ in FEATURES
        ],
        axis=1,
    )
