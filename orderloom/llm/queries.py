"""Queries that run the corpus operators on a data directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.byte_bpe import Vocabulary, encode_and_decode
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.html_extraction import extract_main_text, train_block_labeller
from orderloom.llm.language_id import identify_language, train_language_model
from orderloom.llm.line_dedup import dedup_lines
from orderloom.llm.lm_scoring import score_documents
from orderloom.llm.near_dedup import NearDedupConfig, near_duplicate_groups
from orderloom.llm.quality import score_quality, train_quality_model
from orderloom.llm.substring_dedup import dedup_passages
from orderloom.sources.inputs import input_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` Parquet table."""
    return spark.read.parquet(input_path(data_dir, table))


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_file(os.path.join(vocab_dir, RANKS_FILE))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, returning every document."""
    docs = read_table(spark, data_dir, "documents")
    return dedup_lines(docs).select("doc_id", "n_lines_removed", "text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and its rule- and tree-based quality results."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result_cols = ["base_failed", "kept", "quality_score"]
    return score_quality(docs, model).select("doc_id", *stat_cols, *result_cols)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of five folds out of model training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    predictions = identify_language(
        docs, train_language_model(docs.where(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using a similarity threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, NearDedupConfig(similarity=0.85))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", "n_chars", "n_blocks", "n_main_blocks"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items leaked in each document."""
    docs = read_table(spark, data_dir, "documents")
    contamination = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return contamination.select("doc_id", "contaminated", "containment", "leaked_items")


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model, holding one of seven folds out of training."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(2, of=7)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate text in an earlier document."""
    docs = read_table(spark, data_dir, "documents")
    return dedup_passages(docs).select("doc_id", "n_words_removed", "passages", "text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode_and_decode(docs, load_multilingual_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
