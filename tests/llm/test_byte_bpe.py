import base64
import os
import unicodedata
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_tokens,
    encode_texts,
)
from tests.helpers import assert_same_rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def assert_round_trip(texts, vocabulary, expected_ids):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert [
        text for text, row in zip(texts, ids.to_pylist()) if row != expected_ids(text)
    ] == []
    assert vocabulary.decode(ids).to_pylist() == [
        (text or "").encode() for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text(" \n\t\x1c\x85\xa0's1²aé日😀<|>"), min_size=1))
def test_encoding_matches_tiktoken(vocabulary, expected_ids, texts):
    assert_round_trip(texts, vocabulary, expected_ids)


def test_merge_ties_match_tiktoken_across_piece_lengths(vocabulary, expected_ids):
    rng = Random(0)
    texts = [
        "".join(rng.choices("aaan", k=size)) for size in range(1, 300) for _ in range(9)
    ]
    texts += [char * size for char in "a .0" for size in (*range(1, 70), 20_000)]
    assert_round_trip(texts, vocabulary, expected_ids)


def test_round_trips_all_tokens_and_characters(vocabulary, expected_ids):
    tokens = vocabulary.decode(
        pa.array([[token_id] for token_id in range(50_256)])
    ).to_pylist()
    assert_round_trip(
        [token.decode(errors="ignore") for token in tokens], vocabulary, expected_ids
    )
    # Whether an unassigned code point counts as a letter depends on each library's Unicode version.
    chars = map(chr, range(0x110000))
    texts = [
        f"{char}'s"
        for char in chars
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    assert_round_trip(texts, vocabulary, expected_ids)


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_query_returns_expected_checksums(spark, sample_dir, expected_ids):
    def expected_row(doc_id, text):
        ids = expected_ids(text)
        hash_inputs = (",".join(map(str, ids)), text)
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    docs = values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert_same_rows(
        queries.bpe_round_trip(spark, sample_dir), [expected_row(*doc) for doc in docs]
    )


def test_handles_edge_case_rows_and_empty_input(spark, vocabulary, expected_ids):
    for texts in (2 * EDGE_CASE_TEXTS + ["<|endoftext|>"], [None], []):
        docs = documents(spark, [(None, text) for text in texts]).withColumn(
            "token_ids", F.lit(1)
        )
        result = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
        expected = [(expected_ids(text), (text or "").encode()) for text in texts]
        assert values(result, "token_ids", "decoded") == expected
