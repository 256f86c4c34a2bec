"""Small test corpora and helpers. All texts are synthetic, including the corrupted ones."""

import re
import zlib
from random import Random

import duckdb

from orderloom.expected import read_expected_sql
from orderloom.sources.facts import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "one",
    "a\x00 a a\x00\x00",
    "no\xa0break ÄÖ 😀😀 \x1cfile\x85",
    "x" * 5000,
    "twice\r\ntwice\r\n\n\ntwice",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return split_words((text or "").encode().lower().decode())


def ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def random_text(n_words, seed):
    """Generate a text of random words that are unlikely to repeat."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 11)))
        for _ in range(n_words)
    )


def replace_random_words(text, n_edits, rng):
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return create_local_df(spark, rows, "doc_id bigint, text string")


def run_expected_sql(name, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    return connection.sql(read_expected_sql("llm", name)).fetchall()
