"""Language identification with a byte-level bidirectional GRU.

Texts are split into consecutive fixed-size windows so that texts of any length can be batched.
The network predicts language probabilities for each byte, which are averaged per document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_struct,
)
from orderloom.llm.byte_gru import PADDING, ByteGRU
from orderloom.llm.descent import optimize_adam
from orderloom.llm.frames import batched_arrow_udf, with_struct_fields

UNDETERMINED = "und"

_WINDOWS_PER_STEP = 512
_MIN_WIDTH = 8


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Model and training hyperparameters for language identification.

    Training uses at most ``max_examples`` excerpts of ``window_bytes`` each, balanced across
    languages. The hidden size grows with the number of languages; increase ``steps`` accordingly.
    """

    max_examples: int = 40_000
    window_bytes: int = 64
    units_per_language: int = 2
    steps: int = 300
    batch_size: int = 64
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its class labels."""

    languages: list[str]
    network: ByteGRU
    window_bytes: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all of its bytes."""
        data, byte_offsets = from_binary(texts)
        windows, window_offsets = _cut(data, byte_offsets, self.window_bytes)
        window_sums = np.zeros((len(windows), len(self.languages)))
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            batch_slice = slice(start, start + _WINDOWS_PER_STEP)
            window_sums[batch_slice] = (
                self.network.probabilities(windows[batch_slice].T).sum(axis=1).T
            )
        text_sums = segment_sums(window_sums, window_offsets)
        return text_sums / text_sums.sum(axis=1, keepdims=True).clip(min=1e-9)


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a classifier to predict ``lang`` from ``text``.

    Rows with a null in either column, or with no letters in the text, are ignored. Excerpts are
    sampled by hash from anywhere in the texts, so the model is independent of other columns and
    of partitioning. If there are no valid rows, the model has no languages.
    """
    examples = _sample_excerpts(docs, config)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    windows, _ = _cut(*from_binary(examples["excerpt"]), config.window_bytes)
    rng = np.random.default_rng(config.seed)
    hidden_size = max(_MIN_WIDTH, config.units_per_language * len(languages))
    network = ByteGRU(len(languages), hidden_size, rng)

    def compute_gradients() -> dict[str, np.ndarray]:
        batch_indices = rng.integers(len(windows), size=config.batch_size)
        return network.gradients(windows[batch_indices].T, labels[batch_indices])

    if len(languages) > 1:
        optimize_adam(network.weights, compute_gradients, config.steps, config.rate)
    return LanguageModel(languages.tolist(), network, config.window_bytes)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``lang_score`` and the ``lang_probabilities`` map.

    Texts that are null or contain no letters get ``und``, a score of 0 and an empty map, as do all
    texts if the model has no languages. Ties resolve to the first language in sort order. Each row
    is classified independently from its full text without a shuffle, so duplicate rows and nulls
    in other columns do not affect the result.
    """
    labels = pa.array([UNDETERMINED, *model.languages])

    def predict_batch(texts: pa.Array) -> pa.Array:
        probabilities = np.pad(model.probabilities(texts), [(0, 0), (1, 0)])
        row_indices, label_indices = np.nonzero(probabilities)
        offsets = pa.array(
            np.searchsorted(row_indices, np.arange(len(texts) + 1)), pa.int32()
        )
        return to_struct(
            lang_pred=labels.take(probabilities.argmax(axis=1)),
            lang_score=probabilities.max(axis=1),
            lang_probabilities=pa.MapArray.from_arrays(
                offsets,
                labels.take(label_indices),
                probabilities[row_indices, label_indices],
            ),
        )

    return_type = (
        "lang_pred string, lang_score double, lang_probabilities map<string, double>"
    )
    valid_text = F.when(
        F.col("text").rlike(r"\p{L}") & F.lit(bool(model.languages)), F.col("text")
    )
    return with_struct_fields(
        docs, batched_arrow_udf(predict_batch, return_type)(valid_text)
    )


def _sample_excerpts(docs: DataFrame, config: LanguageTrainingConfig) -> pa.Table:
    """Sample byte windows evenly across languages, provided each language has enough text."""
    texts = docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(F.col("lang").cast("string"), F.col("text").cast("binary"))
    lang_counts = dict(texts.groupBy("lang").count().collect())
    samples_per_text = {
        lang: config.max_examples / len(lang_counts) / n
        for lang, n in lang_counts.items()
    }
    sampling_rates = F.map_from_arrays(
        F.lit(list(samples_per_text)).cast("array<string>"),
        F.lit(list(samples_per_text.values())).cast("array<double>"),
    )
    window_bytes = config.window_bytes
    text_hash = F.col("text_hash")
    target_count = F.floor(
        sampling_rates[F.col("lang")] + F.pmod(text_hash, F.lit(2**53)) / 2**53
    )
    samples = (
        texts.withColumn("text_hash", F.xxhash64("text"))
        .withColumn(
            "n_draws",
            F.least(target_count, F.ceil(2 * F.length("text") / window_bytes)),
        )
        .where(F.col("n_draws") > 0)
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "n_draws")))
        .withColumn("draw", F.xxhash64(text_hash, "draw"))
    )
    start = F.pmod(
        "draw", F.greatest(F.length("text") - window_bytes, F.lit(0)) + 1
    ).cast("int")
    excerpts = samples.select(
        "draw", "lang", F.substring("text", start + 1, window_bytes).alias("excerpt")
    )
    return (
        excerpts.distinct().orderBy("draw", "lang").limit(config.max_examples).toArrow()
    )


def _cut(
    data: np.ndarray, byte_offsets: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded fixed-size windows; return the windows and per-text offsets."""
    lengths = np.diff(byte_offsets)
    window_offsets = lengths_to_offsets(-(-lengths // window_bytes))
    windows = np.full(window_offsets[-1] * window_bytes, PADDING, np.int16)
    windows[concat_ranges(window_offsets[:-1] * window_bytes, lengths)] = data
    return windows.reshape(-1, window_bytes), window_offsets
