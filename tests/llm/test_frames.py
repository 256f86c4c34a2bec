import pytest
from pyspark.sql import functions as F

from orderloom.llm.frames import (
    doc_key,
    join_annotations,
    small_buffers,
    store,
    attach_texts,
)
from orderloom.settings import BROADCAST_BYTES
from tests.helpers import SimulatedCrash, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

CONFLICTING_COLUMNS = (
    "given",
    "doc_rank",
    "text_hash",
    "_salt",
    "_slot",
    "_word",
    "_bits",
    "a.b",
)


@pytest.mark.parametrize(
    "limit", [2**20, 256, 0], ids=["broadcast", "filtered", "shuffled"]
)
def test_annotations_match_documents_for_each_join_strategy(
    spark, without_broadcasts, configure, limit
):
    configure({BROADCAST_BYTES: str(limit)})
    annotated = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        (3, "the same id"),
    ]
    unannotated = [(None, "no id either"), *((n, random_text(5, n)) for n in range(60))]
    rows = annotated + unannotated + 40 * [(None, None)]
    docs = documents(spark, rows).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )
    annotations = store(
        documents(spark, annotated).select(*doc_key(), F.lit(True).alias("is_noted"))
    )

    joined, annotation_col = join_annotations(docs, annotations)
    assert joined.columns == [*docs.columns, annotation_col]
    expected = [(*row, *CONFLICTING_COLUMNS, row in annotated or None) for row in rows]
    assert_same_rows(
        joined.withColumn(annotation_col, F.col(annotation_col)["is_noted"]), expected
    )
    assert_same_rows(
        attach_texts(docs, annotations).select("text"), [row[1:] for row in annotated]
    )


def test_small_buffers_restores_config_after_failure(spark, configure):
    configure({"parquet.block.size": "50000000"})
    original_conf = spark.conf.getAll
    with pytest.raises(SimulatedCrash), small_buffers(spark):
        with small_buffers(spark):
            nested_conf = spark.conf.getAll
        assert spark.conf.getAll == nested_conf != original_conf
        raise SimulatedCrash
    assert spark.conf.getAll == original_conf
