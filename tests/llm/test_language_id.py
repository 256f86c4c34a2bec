import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.byte_gru import PADDING, ByteGRU
from orderloom.llm.language_id import (
    LanguageTrainingConfig,
    identify_language,
    train_language_model,
)
from orderloom.sources.facts import create_local_df
from tests.helpers import values

COLUMNS = "doc_id bigint, text string, lang string"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGRU(3, 4, rng)
    network.weights = {
        name: weight.astype(float) for name, weight in network.weights.items()
    }
    windows = rng.integers(0, 5, (7, 4))
    labels = np.array([0, 2, 1, 2])
    windows[4:, 1] = PADDING

    def loss():
        true_class_probs = network.probabilities(windows)[labels, :, np.arange(4)].T
        return -np.log(true_class_probs[windows != PADDING]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_before = loss()
        network.weights[name] += step
        assert loss() - loss_before == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_gru_ignores_padding_and_is_bidirectional():
    network = ByteGRU(2, 4, np.random.default_rng(0))
    unpadded = network.probabilities(np.array([[1], [2], [3]]))
    padded = network.probabilities(np.array([[1], [2], [3], [PADDING], [PADDING]]))
    assert padded[:, :3] == pytest.approx(unpadded) and not padded[:, 3:].any()
    for perturbed_window in ([[9], [2], [3]], [[1], [2], [9]]):
        assert network.probabilities(np.array(perturbed_window))[0, 1] != unpadded[0, 1]


def test_held_out_accuracy(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = queries.language_id(spark, sample_dir).join(labels, "doc_id").collect()
    assert len(rows) == labels.count() and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_scores_full_text_and_handles_edge_case_rows(spark):
    latin = "tomo lina sela "
    greek = "λόγος και ώρα "
    examples = [(n, latin * (n + 1), "la") for n in range(40)] + [
        (40, greek * 30, "el")
    ]
    examples += [(41, None, "xx"), (42, "123", "xx"), (43, greek, None)]
    model = train_language_model(
        create_local_df(spark, examples, COLUMNS), LanguageTrainingConfig(steps=40)
    )
    assert model.languages == ["el", "la"]

    texts = [None, "", "12 + 3 😀", latin, latin, greek, latin * 3000 + greek * 9000]
    docs = create_local_df(spark, [(None, text, "el") for text in texts], COLUMNS)
    rows = identify_language(docs.withColumn("lang_pred", F.lit(1)), model).collect()
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "la",
        "la",
        "el",
        "el",
    ]
    assert (rows[0].lang_score, rows[0].lang_probabilities) == (0, {})
    assert rows[-1].lang_probabilities["la"] == pytest.approx(1 / 6, abs=0.05)


def test_empty_table(spark):
    empty_df = create_local_df(spark, [], COLUMNS)
    model = train_language_model(empty_df)
    assert values(identify_language(empty_df, model)) == []
    docs = create_local_df(spark, [(1, "words", None)], COLUMNS)
    assert values(identify_language(docs, model), "lang_pred") == [("und",)]
