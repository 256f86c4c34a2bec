"""Extract the main text of web pages with an LSTM block labeller."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import to_strings, to_struct
from orderloom.llm.block_features import Blocks
from orderloom.llm.block_lstm import BlockLSTM
from orderloom.llm.descent import optimize_adam
from orderloom.llm.frames import batched_arrow_udf, with_struct_fields
from orderloom.llm.html_blocks import Page, parse_page
from orderloom.llm.page_layouts import generate_labelled_page

_MIN_WORDS = 1000
_FILLER_WORDS = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor.".split()


@dataclass(frozen=True)
class LabellerTrainingConfig:
    """Model and training hyperparameters for the block labeller.

    Synthetic layouts use up to ``sample_words`` words from each of about ``sample_pages`` pages.
    """

    sample_pages: int = 200
    sample_words: int = 500
    layouts: int = 3000
    width: int = 16
    steps: int = 400
    batch_size: int = 32
    rate: float = 0.03
    seed: int = 0


def train_block_labeller(
    pages: DataFrame, config: LabellerTrainingConfig = LabellerTrainingConfig()
) -> BlockLSTM:
    """Train a block labeller on synthetic layouts filled with words sampled from ``html``.

    No labels are required. Samples with too few words (e.g. empty input) are padded with filler.
    """

    def extract_words(html: pa.Array) -> pa.Array:
        texts = (
            " ".join(block.text for block in page.blocks) for page in _parse_pages(html)
        )
        word_lists = [text.split()[: config.sample_words] for text in texts]
        return pa.array(word_lists, pa.list_(pa.string()))

    sample = pages.select("html").dropna().withColumn("draw", F.xxhash64("html"))
    sampled_hashes = (
        sample.select("draw").distinct().orderBy("draw").limit(config.sample_pages)
    )
    sample = sample.join(F.broadcast(sampled_hashes), "draw").dropDuplicates(["draw"])
    sampled_rows = sample.select(
        "draw", batched_arrow_udf(extract_words, "array<string>")("html")
    ).collect()
    words = [word for _, page_words in sorted(sampled_rows) for word in page_words]
    words += _FILLER_WORDS * ((_MIN_WORDS - len(words)) // len(_FILLER_WORDS))
    rng = Random(config.seed)
    examples = [generate_labelled_page(words, rng) for _ in range(config.layouts)]
    return fit_block_labeller(examples, config)


def fit_block_labeller(
    examples: Sequence[tuple[Page, Sequence[bool]]],
    config: LabellerTrainingConfig = LabellerTrainingConfig(),
) -> BlockLSTM:
    """Fit a block labeller on parsed pages with one label per block, e.g. hand-labelled data."""
    blocks = Blocks.of([page for page, _ in examples])
    labels = np.array([label for _, page_labels in examples for label in page_labels])
    rng = np.random.default_rng(config.seed)
    labeller = BlockLSTM(config.width, rng)

    def compute_gradients() -> dict[str, np.ndarray]:
        batch, block_indices = blocks.of_pages(
            rng.integers(len(examples), size=config.batch_size)
        )
        return labeller.gradients(batch, labels[block_indices])

    optimize_adam(labeller.weights, compute_gradients, config.steps, config.rate)
    return labeller


def extract_main_text(pages: DataFrame, labeller: BlockLSTM) -> DataFrame:
    """Extract the main ``text`` from each row's full ``html``; add ``n_chars`` and block counts.

    Blocks classified as main content are joined with blank lines in document order. Null or empty
    HTML and pages without main content yield an empty string. Markup may be malformed, arbitrarily
    nested or truncated. Rows are processed independently without a shuffle, so duplicate rows and
    nulls in other columns do not affect the result.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        parsed_pages = _parse_pages(html)
        blocks = Blocks.of(parsed_pages)
        main_masks = np.split(
            labeller.probabilities(blocks) >= 0.5, blocks.page_offsets[1:-1]
        )
        main_blocks = [
            list(compress(page.blocks, mask))
            for page, mask in zip(parsed_pages, main_masks)
        ]
        texts = [
            "\n\n".join(block.text for block in page_blocks)
            for page_blocks in main_blocks
        ]
        return to_struct(
            text=pa.array(texts, pa.string()),
            n_chars=np.array([len(text) for text in texts]),
            n_blocks=np.diff(blocks.page_offsets),
            n_main_blocks=np.array([len(page_blocks) for page_blocks in main_blocks]),
        )

    return_type = "text string, n_chars bigint, n_blocks bigint, n_main_blocks bigint"
    return with_struct_fields(
        pages, batched_arrow_udf(extract_batch, return_type)("html")
    )


def _parse_pages(html: pa.Array) -> list[Page]:
    return [parse_page(markup) for markup in to_strings(html)]
