"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the session, the output of the previous stage, and the data directory
containing the ``labels`` and ``benchmark`` tables. All stages but the last preserve their input
columns, regardless of name. The first stage filters out null and empty texts, and the third
removes duplicate rows. Every stage accepts an empty DataFrame.
"""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.byte_bpe import encode_and_decode
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.frames import store
from orderloom.llm.line_dedup import dedup_lines
from orderloom.llm.near_dedup import drop_near_duplicates
from orderloom.llm.quality import score_quality, train_quality_model
from orderloom.llm.queries import load_multilingual_vocabulary, read_table
from orderloom.llm.words import WORD_CHARACTER
from orderloom.settings import session_builder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or that the quality classifier rejects."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return _apply_preserving_columns(
        docs, lambda df: score_quality(df, model).where("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, and drop documents that have no words left as a result."""
    should_keep = (F.col("n_lines_removed") == 0) | F.col("text").rlike(WORD_CHARACTER)
    deduped_df = _apply_preserving_columns(
        docs, lambda df: dedup_lines(df).where(should_keep)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    is_clean = ~F.col("contaminated")
    return _apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark_df).where(is_clean)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text)."""
    encoded_df = encode_and_decode(docs, load_multilingual_vocabulary())
    return encoded_df.withColumns(
        {
            "n_tokens": F.size("token_ids").cast("bigint"),
            "round_trip": F.col("decoded")
            == F.coalesce("text", F.lit("")).cast("binary"),
        }
    ).drop("decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters rows or updates ``text``, preserving all other columns."""
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("given"))
    packed_df = packed_df.withColumn(
        "given", F.col("given").withField("text", F.lit(""))
    )
    restored_struct = F.col("given").withField("text", F.col("text")).alias("given")
    return transform(packed_df).select(restored_struct).select("given.*")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(session_builder().getOrCreate(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
