from random import Random

from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.sources.facts import create_local_df
from tests.helpers import assert_same_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
)

CONFLICTING_COLUMNS = (
    "kept",
    "n_words",
    "n_lines_removed",
    "contaminated",
    "given",
    "doc_rank",
    "a.b",
)


def write_data_folder(spark, data_dir, rows, labels, items):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    tables = {
        "documents": docs.withColumns(
            {name: F.lit(name) for name in CONFLICTING_COLUMNS}
        ),
        "labels": create_local_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_local_df(spark, items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_applies_all_stages_and_preserves_extra_columns(spark, tmp_path):
    clean_texts = {n: random_text(80, n) for n in range(100, 120)}
    benchmark_text = random_text(20, 1)
    noisy_texts = {n: random_text(80, n).replace(" ", "$$$ ") for n in range(200, 220)}
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *clean_texts.items(),
        *noisy_texts.items(),
        (100, clean_texts[100]),
    ]
    rows += [
        (300, clean_texts[101]),
        (301, f"{clean_texts[102]}x\n{random_text(80, 2)}"),
        (302, replace_random_words(clean_texts[103], 1, Random(0))),
        (303, f"{random_text(60, 3)} {benchmark_text}"),
        (None, random_text(80, 4)),
    ]
    labels = [(n, int(n in clean_texts)) for n in [*clean_texts, *noisy_texts] if n % 5]
    result = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, rows, labels, [(1, benchmark_text)])
    )
    retained_texts = clean_texts | {301: random_text(80, 2), None: random_text(80, 4)}
    expected = [
        (doc_id, text, len(text), *CONFLICTING_COLUMNS, True)
        for doc_id, text in retained_texts.items()
    ]
    assert_same_rows(result.drop("token_ids", "n_tokens"), expected)


def test_empty_tables(spark, tmp_path):
    assert (
        values(
            corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [], []))
        )
        == []
    )
