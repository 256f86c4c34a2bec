from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm.line_dedup import dedup_lines, is_within_edit_distance
from tests.helpers import assert_same_rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, split_words


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def brute_force_line_dedup(texts, max_edits, min_near_chars):
    def is_duplicate(line, other):
        comparable = abs(len(line) - len(other)) <= max_edits
        comparable &= min(len(line), len(other)) >= min_near_chars
        return line == other or comparable and distance(line, other) <= max_edits

    seen = []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            if not split_words(line) or not any(
                is_duplicate(line, other) for other in seen
            ):
                retained_lines.append(line)
            seen += [line] if split_words(line) else []
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


@given(st.text("abc", max_size=7), st.text("abc", max_size=7), st.integers(0, 3))
def test_bounded_edit_distance(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        distance(left, right) <= max_edits
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_matches_brute_force(spark, max_edits):
    rng = Random(max_edits)

    def random_line():
        chars = list(rng.choice(["abcab😀abcdd", "the quick fox", "aaaaaaaé", "short"]))
        for _ in range(rng.randint(0, 4)):
            index = rng.randint(0, len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
        return "".join(chars)

    texts = EDGE_CASE_TEXTS + [
        "\n".join(random_line() for _ in range(6)) for _ in range(40)
    ]
    result = dedup_lines(documents(spark, list(enumerate(texts))[::-1]), max_edits, 6)
    assert_same_rows(result, brute_force_line_dedup(texts, max_edits, 6))


def test_handles_skew_long_lines_edge_case_ids_and_column_conflicts(
    spark, without_broadcasts
):
    long_line = random_text(20_000, 1)
    skewed_rows = [
        (10 + n, f"same footer\nvisitor number {chr(0x4E00 + n)} today")
        for n in range(90)
    ]
    edge_case_rows = [
        (1, long_line),
        (2, long_line + "!"),
        (3, "aa\naa"),
        (3, "aa\naa"),
        (3, "bb"),
        (None, "bb\ncc"),
    ]
    docs = documents(spark, skewed_rows + edge_case_rows).withColumns(
        {name: F.lit("mine") for name in ("line", "doc_rank", "n_lines_removed")}
    )
    result = dedup_lines(docs)
    assert result.columns == docs.columns
    expected = [
        (1, long_line, 0),
        (2, "", 1),
        (3, "aa", 1),
        (3, "aa", 1),
        (3, "bb", 0),
        (None, "cc", 1),
    ]
    expected += [
        (*skewed_rows[0], 0),
        *((doc_id, "", 2) for doc_id, _ in skewed_rows[1:]),
    ]
    assert_same_rows(
        result, [(doc_id, text, "mine", "mine", n) for doc_id, text, n in expected]
    )


def test_short_lines_match_within_one_edit_by_default(spark):
    # These lines and their typos are synthetic test data.
    texts = [
        "The quiet barn.",
        "The, quiet barn.\nA red fox",
        "a\na",
        "b",
        "b\nc",
        "ab\nxyz\n😀",
    ]
    expected = [
        (0, texts[0], 0),
        (1, "A red fox", 1),
        (2, "a", 1),
        (3, "", 1),
        (4, "", 2),
    ]
    result = dedup_lines(documents(spark, list(enumerate(texts))))
    assert_same_rows(result, [*expected, (5, "xyz", 2)])


def test_empty_table(spark):
    assert values(dedup_lines(documents(spark, []))) == []
