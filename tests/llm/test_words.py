import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.components import connected_components
from orderloom.llm.words import LOWER_CASE, to_sorted_sets, find_words, shingles
from orderloom.sources.facts import create_local_df
from tests.helpers import values
from tests.llm.corpus import lower_words, ngrams

TEXTS = st.lists(
    st.none() | st.text("aAbé\x00 \t\n", max_size=60), min_size=1, max_size=6
)


def hashes_preserve_equality(hashes, items):
    return (
        len(set(hashes)) == len(set(items)) == len(set(zip(hashes, items, strict=True)))
    )


@settings(deadline=None)
@given(TEXTS)
def test_word_and_shingle_hashes_match_iff_inputs_are_equal(texts):
    word_hashes = find_words(
        pa.array(["sliced away", *texts], pa.string())[1:], LOWER_CASE
    ).hashes()
    word_lists = [lower_words(text) for text in texts]
    assert word_hashes.lengths.tolist() == [len(words) for words in word_lists]
    assert hashes_preserve_equality(
        word_hashes.values.tolist(), [word for words in word_lists for word in words]
    )
    trigrams = shingles(word_hashes, 3)
    assert hashes_preserve_equality(
        trigrams.values.tolist(),
        [ngram for words in word_lists for ngram in ngrams(words, 3)],
    )
    assert to_sorted_sets(trigrams).lengths.tolist() == [
        len(set(ngrams(words, 3))) for words in word_lists
    ]


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["a" * pos + "b" + "a" * (39 - pos) for pos in range(40)]
    assert len(np.unique(find_words(pa.array(words)).hashes().values)) == 40


def test_connected_components_handles_path_star_and_self_loop(spark):
    path = [7, 3, 9, 1, 8, 2, 6]
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(20, 30)),
        (50, 50),
        (3, 7),
    ]
    result = connected_components(
        create_local_df(spark, edges, "node bigint, root bigint")
    )
    expected = dict.fromkeys([2, 3, 6, 7, 8, 9], 1) | dict.fromkeys(
        [*range(21, 30), 99], 20
    )
    assert sorted(values(result)) == sorted(expected.items())
