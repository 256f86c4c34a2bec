import re
import string
from random import Random

import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.decontamination import find_contamination
from orderloom.settings import BROADCAST_BYTES
from orderloom.sources.facts import create_local_df
from tests.helpers import physical_plan, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    lower_words,
    random_text,
    ngrams,
)


def make_items_df(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


def brute_force_leaks(docs, items):
    def tokenize(text):
        return lower_words(
            re.sub(f"[{re.escape(string.punctuation)}]", " ", text or "")
        )

    targets = [
        (item_id, min(5, len(words)), words)
        for item_id, text in items
        if (words := tokenize(text))
    ]
    targets = [(item_id, n, set(ngrams(words, n))) for item_id, n, words in targets]
    leaks = set()
    for doc_id, text in docs:
        doc_grams = {
            n: set(ngrams(tokenize(text), n)) for n in {n for _, n, _ in targets}
        }
        scores = (
            (item_id, len(grams & doc_grams[n]) / len(grams))
            for item_id, n, grams in targets
        )
        leaks |= {
            (doc_id, item_id, containment)
            for item_id, containment in scores
            if containment >= 0.5
        }
    return leaks


def extract_leaks(rows):
    assert all(row.contaminated == bool(row.leaked_items) for row in rows)
    assert all(
        row.containment == max([0, *dict(row.leaked_items).values()]) for row in rows
    )
    return {(row.doc_id, *item) for row in rows for item in row.leaked_items}


def test_query_matches_brute_force(spark, sample_dir):
    docs = values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    items = values(
        queries.read_table(spark, sample_dir, "benchmark"), "item_id", "text"
    )
    rows = queries.decontamination(spark, sample_dir).collect()
    assert (
        len(rows) == len(docs)
        and extract_leaks(rows) == brute_force_leaks(docs, items) != set()
    )


@pytest.mark.parametrize("limit", [2**26, 50_000])
def test_edited_split_and_embedded_items_match_brute_force(spark, configure, limit):
    configure({BROADCAST_BYTES: str(limit)})
    rng = Random(0)
    texts = [
        random_text(size, size) for size in (1, 3, 5, 6, 9, 14, 25, 40, 90, 200, 1500)
    ]
    items = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (4, texts[4]),
        (None, random_text(20, 20)),
    ]
    docs = [
        f"{random_text(100_000, 0)} {texts[5]} {random_text(9, 99)}",
        random_text(20, 20),
        *EDGE_CASE_TEXTS,
    ]
    for text in texts:
        words, half = text.split(), len(text.split()) // 2
        docs += [
            f"{random_text(300, 7)} ({', '.join(words).title()})",
            " ".join(words[: half + 2]),
        ]
        docs += [" ".join([*words[:half], random_text(2000, 8), *words[half:]])]
        docs += [
            replace_random_words(text, len(words) // words_per_edit, rng)
            for words_per_edit in (6, 8, 12)
        ]
    docs = [*enumerate(docs), (None, texts[7]), (1, docs[1])]
    docs_df = documents(spark, docs).withColumns(
        {"items": F.lit(1), "contaminated": F.lit("mine")}
    )
    rows = find_contamination(docs_df, make_items_df(spark, items)).collect()
    assert len(rows) == len(docs) and extract_leaks(rows) == brute_force_leaks(
        docs, items
    )


def test_single_block_plan_has_one_scan_one_udf_and_no_shuffle(spark, sample_dir):
    plan = physical_plan(
        queries.decontamination(spark, sample_dir).where("NOT contaminated")
    )
    assert [
        plan.count(node) for node in ("FileScan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]


def test_empty_tables(spark):
    rows = [(1, "some words")]
    assert (
        values(find_contamination(documents(spark, []), make_items_df(spark, rows)))
        == []
    )
    result = find_contamination(documents(spark, rows), make_items_df(spark, []))
    assert values(result) == [(*rows[0], False, 0.0, [])]
