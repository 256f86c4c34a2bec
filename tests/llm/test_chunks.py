from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderloom.llm import chunks
from orderloom.llm.chunks import each_chunk, exchange, store_chunks
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text


def make_distinct_word_docs(spark, n_docs):
    """Create a single-partition DataFrame of 1,000-word texts with no repeated words."""
    words = F.sequence(F.col("id") * 1000, F.col("id") * 1000 + 999).cast(
        "array<string>"
    )
    return spark.range(n_docs, numPartitions=1).withColumn(
        "text", F.array_join(words, " ")
    )


def test_large_partition_is_written_in_small_row_groups(spark):
    (path,) = store_chunks(make_distinct_word_docs(spark, 2000), 2**20).inputFiles()
    footer = pq.read_metadata(urlparse(path).path)
    sizes = [footer.row_group(i).total_byte_size for i in range(footer.num_row_groups)]
    assert sum(sizes) > 16_000_000 and max(sizes) < 5_000_000


def test_large_partition_is_read_in_small_arrow_batches(spark, monkeypatch):
    def each_chunk_with_size_check(batches):
        for batch in batches:
            assert batch.nbytes < 2_000_000
            yield from each_chunk([batch])

    def map_chunk(chunk):
        return np.zeros(1, np.uint64), np.ones((1, 1), np.int64)

    monkeypatch.setattr(chunks, "each_chunk", each_chunk_with_size_check)
    stored = store_chunks(make_distinct_word_docs(spark, 600), 2**18)
    assert (
        exchange(stored, map_chunk, lambda bucket: bucket.values, 100).count()
        == stored.count()
        > 10
    )


def test_chunks_are_independent_of_arrow_batch_size(spark, configure):
    texts = [*EDGE_CASE_TEXTS, *(random_text(20 + n, n) for n in range(60))]
    docs = documents(spark, list(enumerate(texts))).coalesce(1)
    expected = store_chunks(docs, 3000).sort("chunk").collect()
    assert [doc.doc_id for row in expected for doc in row.docs] == list(
        range(len(texts))
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    assert store_chunks(docs, 3000).sort("chunk").collect() == expected
