"""DataFrame helpers that the corpus operators use to read, key and annotate documents.

A documents table has an integer ``doc_id``, a string ``text`` and any other columns, which pass
through unchanged. A result column replaces an input column of the same name.

A document is identified by the combination of its id and text. Rows that match on both are the
same document and get the same result. Documents are ordered by id with nulls last, then by text
hash.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import slice_by_weight
from orderloom.operators.skew import fits_broadcast, join_wide_rows
from orderloom.sources.scratch import materialize

DOC_KEY = ["doc_rank", "text_hash"]
MAX_RANK = 2**63 - 1

# Fixed overhead added to each row's size, so that batches of empty texts are also bounded.
_ROW_OVERHEAD = 256
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_BUFFER_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**20),
    "parquet.block.size": str(2**22),
    # By default, a page or row group buffers 100 rows before its first size check.
    "parquet.page.size.row.check.min": "1",
    # Otherwise the writer keeps every row group's min and max in memory until the file is closed.
    "parquet.column.statistics.enabled": "false",
}


def doc_key() -> list[Column]:
    """Return the non-null ``DOC_KEY`` columns that identify and order documents."""
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_RANK))
    return [rank.alias("doc_rank"), F.xxhash64("text").alias("text_hash")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and ``text`` for every row."""
    return docs.select(*doc_key(), "text")


def batched_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, batch_size: int = 2**20
) -> Callable[..., Column]:
    """Wrap a function that maps Arrow arrays to an Arrow array as a Spark UDF.

    ``func`` receives about ``batch_size`` bytes or elements of its first argument per call, which
    bounds its memory use regardless of Spark's batch size. Individual values are never split.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(columns[0].type)
                else pc.binary_length
            )
            row_sizes = length_fn(columns[0]).fill_null(0).to_numpy() + _ROW_OVERHEAD
            for row_slice in slice_by_weight(row_sizes, batch_size):
                yield func(*(values[row_slice] for values in columns))

    # Mark as nondeterministic, or the optimizer inlines the UDF into filters and runs it twice.
    udf = F.arrow_udf(process_batches, return_type).asNondeterministic()
    return lambda *columns: udf(F.struct(*columns))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, wrapping ``value`` in a one-element array to avoid recomputing it."""
    return F.transform(F.array(value), func)[0]


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once and add each of its fields as a column."""
    temp_col = _temp_column_name()
    rows = rows.withColumn(temp_col, struct_col)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join materialized ``annotations``, at most one per ``DOC_KEY``, to the documents.

    Returns the joined DataFrame and the name of the new annotation struct column. Annotations are
    broadcast if their measured size is small enough, to avoid shuffling the texts. Otherwise texts
    that may have a match are shuffled, and heavily duplicated documents are spread across tasks
    to limit skew.
    """
    temp_col = _temp_column_name()
    annotation = F.struct("*").alias(temp_col)
    if fits_broadcast(annotations):
        join_condition = [
            expr == F.col(temp_col)[key] for expr, key in zip(doc_key(), DOC_KEY)
        ]
        return (
            docs.join(F.broadcast(annotations.select(annotation)), join_condition, how),
            temp_col,
        )
    # Nest the input columns in a struct to avoid name collisions with columns added by the join.
    keyed_docs = docs.select(*doc_key(), F.struct("*").alias("given"))
    joined = join_wide_rows(
        keyed_docs, annotations.select(*DOC_KEY, annotation), DOC_KEY, how
    )
    return joined.select("given.*", temp_col), temp_col


def attach_texts(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Add the document text to materialized ``annotations``, at most one per ``DOC_KEY``."""
    joined, annotation_col = join_annotations(
        docs.select("doc_id", "text"), annotations, "inner"
    )
    return joined.select(f"{annotation_col}.*", "text").dropDuplicates(DOC_KEY)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and let Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def small_buffers(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches and Parquet row groups to a few megabytes.

    Spark's defaults suit small rows. With long texts or packed arrays, a task holds several copies
    of most of its partition, largely in off-heap memory that stays allocated. Data written in this
    context is also read back in small batches. Individual rows are never split.
    """
    previous_conf = {key: spark.conf.get(key, None) for key in _SMALL_BUFFER_CONF}
    try:
        for key, value in _SMALL_BUFFER_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _temp_column_name() -> str:
    return f"_{uuid4().hex}"
