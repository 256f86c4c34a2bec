from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import passage_search, queries, substring_dedup, token_lists
from orderloom.llm.arrays import lengths_to_offsets, rehash
from orderloom.llm.compact_windows import compact_windows
from orderloom.llm.passage_match import matching_spans
from orderloom.llm.passage_search import search_sources
from orderloom.llm.substring_dedup import dedup_passages
from orderloom.llm.words import HashSequences
from tests.helpers import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_words,
    random_text,
    ngrams,
)


def make_hash_sequences(*sequences):
    flat = np.array([token for seq in sequences for token in seq], np.uint64)
    return HashSequences(
        rehash(flat, 0), lengths_to_offsets(np.array([len(seq) for seq in sequences]))
    )


@settings(deadline=None, max_examples=25)
@given(st.lists(st.lists(st.integers(0, 9), max_size=14), min_size=1, max_size=3))
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(sequences):
    tokens = make_hash_sequences(*sequences)
    windows = compact_windows(tokens, 4, 1)
    for offset, seq in zip(tokens.offsets, sequences):
        for start in range(len(seq)):
            for end in range(start + 4, len(seq) + 1):
                mask = (windows.start <= offset + start) & (
                    offset + start <= windows.centre
                )
                mask &= (windows.centre < offset + end) & (offset + end <= windows.end)
                expected = compact_windows(
                    make_hash_sequences(seq[start:end]), end - start, 1
                )
                assert windows.signature[mask].tolist() == expected.signature.tolist()


def test_repeated_tokens_do_not_create_one_window_per_token():
    assert len(compact_windows(make_hash_sequences([7] * 100_000), 46, 1).centre) < 5000


def test_matching_spans_agrees_with_brute_force_jaccard():
    rng = Random(0)
    for _ in range(300):
        left = rng.choices(range(12), k=25)
        right = [token if rng.random() < 0.8 else rng.randrange(20) for token in left]
        covered = set()
        for start, (left_ngram, right_ngram) in enumerate(
            zip(ngrams(left, 6), ngrams(right, 6))
        ):
            if (
                len({*left_ngram} & {*right_ngram}) / len({*left_ngram, *right_ngram})
                >= 0.7
            ):
                covered |= set(range(start, start + 6))
        expected = []
        for span_start in sorted(pos for pos in covered if pos - 1 not in covered):
            span_end = min(set(range(span_start, 26)) - covered)
            shared = [pos for pos in range(span_start, span_end) if left[pos] in right]
            expected += (
                [(shared[0], shared[-1] + 1)] if shared[-1] - shared[0] >= 5 else []
            )
        pair = np.array([left * 2, right * 2], np.uint32)
        actual = list(zip(*matching_spans(*pair, np.array([0, 25, 50]), 6, 0.7)))
        assert actual == expected + [(start + 25, end + 25) for start, end in expected]


def test_query_removes_all_exact_duplicates_with_few_false_positives(spark, sample_dir):
    texts = dict(
        values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    rows = sorted(queries.substring_dedup(spark, sample_dir).collect())
    assert len(rows) == len(texts) and any(row.passages for row in rows)
    seen_passages, seen_shingles = set(), set()
    for row in rows:
        words = lower_words(texts[row.doc_id])
        removed = {offset + i for offset, size, _ in row.passages for i in range(size)}
        for start, ngram in enumerate(ngrams(words, 50)):
            assert ngram not in seen_passages or removed.issuperset(
                range(start, start + 50)
            )
        for offset, size, source_id in row.passages:
            assert size >= 50 and source_id < row.doc_id
            assert (
                np.mean(
                    [
                        ngram in seen_shingles
                        for ngram in ngrams(words[offset : offset + size], 5)
                    ]
                )
                > 0.8
            )
        assert lower_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        seen_passages.update(ngrams(words, 50))
        seen_shingles.update(ngrams(words, 5))


def test_dedup_handles_injected_duplicates_and_edge_cases(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_TOKENS_PER_TASK", 20_000)
    common = random_text(50, 1)
    short_text = random_text(49, 2)
    base_words = random_text(80, 3).split()
    passage = random_text(50, 4)
    long_text = random_text(50_000, 5)
    fragments = ngrams(passage.split(), 5)
    unchanged = [
        *enumerate(2 * EDGE_CASE_TEXTS),
        (20, common),
        (20, common),
        (21, short_text),
    ]
    unchanged += [
        (22, " ".join(base_words)),
        (23, f"{random_text(9, 6)} {short_text} {random_text(9, 7)}"),
        (24, long_text),
    ]
    unchanged += [(25, f"{random_text(60, 8)} {random_text(60, 8)}")]
    # The full passage's min-hashes first occur in these fragment documents.
    unchanged += [
        (26 + n, " ".join([*fragment, "gap"] * 20))
        for n, fragment in enumerate(fragments)
    ]
    unchanged += [(98, "ha ho " * 500), (99, passage)]
    cases = [(doc_id, text, text, []) for doc_id, text in unchanged]
    cases += [
        (
            100,
            " ".join(["so", *base_words[:40], "changed", *base_words[41:], "on"]),
            "so  on",
            [(1, 80, 22)],
        ),
        (
            101,
            " ".join([*base_words[:40], "added", *base_words[40:]]),
            "",
            [(0, 81, 22)],
        ),
        (102, f"é {passage}", "é ", [(1, 50, 99)]),
        (103, "ho " + "ha ho " * 900, " ", [(0, 1801, 98)]),
        (None, f"{long_text}\nend", "\nend", [(0, 50_000, 24)]),
    ]
    for n in range(200, 900):
        cases += [
            (n, f"a{n}\t{common.capitalize()}\nz{n}", f"a{n}\t\nz{n}", [(1, 50, 20)])
        ]
    docs = documents(spark, [case[:2] for case in cases][::-1]).withColumn(
        "spans", F.lit("mine")
    )
    rows = dedup_passages(docs, chunk_bytes=100_000).collect()
    actual = [
        (row.doc_id, row.text, [tuple(span) for span in row.passages]) for row in rows
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, *rest) for doc_id, _, *rest in cases), key=str
    )
    assert {row.spans for row in rows} == {"mine"}


def test_finds_near_duplicate_source_after_many_edited_copies(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_CONTEXTS_PER_TILE", 16)
    monkeypatch.setattr(substring_dedup, "_MIN_TOKENS_PER_PASS", 300_000)

    # The passages and their edits are synthetic.
    def replace_words(words, positions, prefix):
        return " ".join(
            f"{prefix}x{pos}" if pos in positions else word
            for pos, word in enumerate(words)
        )

    texts, expected = [], {}
    for base_id in range(0, 1000, 100):
        words = random_text(60, base_id).split()
        for n in range(30):
            texts += [
                (
                    base_id + n,
                    replace_words(words, (10 + n % 10, 22 + n % 15, 49 - n % 8), n),
                )
            ]
        texts += [
            (base_id + 50, " ".join(words)),
            (base_id + 51, replace_words(words, (30,), 51)),
        ]
        expected[base_id + 51] = ("", [(0, 60, base_id + 50)])
    rows = dedup_passages(documents(spark, texts[::-1]), chunk_bytes=10_000).collect()
    actual = {
        row.doc_id: (row.text, [tuple(span) for span in row.passages]) for row in rows
    }
    assert {doc_id: actual[doc_id] for doc_id in expected} == expected


def test_search_coverage_matches_brute_force_over_earlier_candidates():
    rng = Random(0)

    def make_context():
        n_before = rng.randint(4, 7)
        n_after = rng.randint(4, 7)
        positions = range(7 - n_before, 8 + n_after)
        tokens = [pos if rng.random() < 0.8 else rng.randrange(30) for pos in positions]
        return {
            "tile": rng.randrange(2),
            "doc_rank": rng.randrange(12),
            "lead": n_before,
            "tokens": np.array(tokens, np.uint32).tobytes(),
            "is_open": bytes(rng.random() < 0.7 for _ in tokens),
        }

    def get_covered_positions(query, candidate):
        query_tokens, candidate_tokens = (
            np.frombuffer(row["tokens"], np.uint32) for row in (query, candidate)
        )
        candidate_tokens = dict(
            enumerate(candidate_tokens, start=query["lead"] - candidate["lead"])
        )
        aligned_tokens = np.array(
            [
                candidate_tokens.get(pos, ~token)
                for pos, token in enumerate(query_tokens)
            ]
        )
        spans = zip(
            *matching_spans(
                query_tokens, aligned_tokens, np.array([0, len(query_tokens)]), 8, 0.7
            )
        )
        return {
            pos
            for start, end in spans
            for pos in range(start, end)
            if query["is_open"][pos]
        }

    for _ in range(100):
        query_rows, candidates = [make_context() for _ in range(6)], [
            make_context() for _ in range(20)
        ]
        spans = search_sources(
            pa.Table.from_pylist(query_rows), pa.Table.from_pylist(candidates), 8, 0.7
        )
        actual = {
            (row, pos) for row, start, end, _ in spans.T for pos in range(start, end)
        }
        assert {
            (row, pos) for row, pos in actual if query_rows[row]["is_open"][pos]
        } == {
            (row, pos)
            for row, query in enumerate(query_rows)
            for candidate in candidates
            if candidate["tile"] == query["tile"]
            and candidate["doc_rank"] < query["doc_rank"]
            for pos in get_covered_positions(query, candidate)
        }


def test_contexts_sharing_only_a_short_phrase_are_not_compared_pairwise(monkeypatch):
    comparison_counts = []

    def matching_spans_spy(left, right, offsets, *args):
        comparison_counts.append(len(offsets) - 1)
        return matching_spans(left, right, offsets, *args)

    def make_context(doc_rank):
        tokens = np.arange(91, dtype=np.uint64) + 100 * (doc_rank + 1)
        tokens[23:68], tokens[68] = range(45), 10**6 + doc_rank % 300
        data = rehash(tokens, 0).astype(np.uint32).tobytes()
        return {
            "tile": 0,
            "doc_rank": doc_rank,
            "lead": 45,
            "tokens": data,
            "is_open": b"\1" * 91,
        }

    monkeypatch.setattr(passage_search, "matching_spans", matching_spans_spy)
    contexts = pa.Table.from_pylist([make_context(doc_rank) for doc_rank in range(600)])
    spans = search_sources(contexts, contexts, 46, 0.8)
    assert sorted(spans.T.tolist()) == [[n, 23, 69, n - 300] for n in range(300, 600)]
    assert sum(comparison_counts) <= 600


def test_every_candidate_covering_an_open_token_shares_a_probe_with_the_query():
    rng = Random(1)

    def make_context(doc_rank, pattern):
        n_before = rng.randint(4, 7)
        n_after = rng.randint(4, 7)
        shared = pattern[7 - n_before : 8 + n_after]
        tokens = [
            token if rng.random() < 0.6 else rng.randrange(40) for token in shared
        ]
        tokens[n_before] = pattern[7]
        return {
            **dict.fromkeys(("tile", "chunk", "anchor"), 0),
            "doc_rank": doc_rank,
            "lead": n_before,
            "tokens": np.array(tokens, np.uint32).tobytes(),
            "is_open": bytes(rng.random() < 0.3 for _ in tokens),
        }

    def get_covered_positions(rows, spans):
        matched = {
            (row, pos) for row, start, end, _ in spans.T for pos in range(start, end)
        }
        return {(row, pos) for row, pos in matched if rows[row]["is_open"][pos]}

    for period in (1, 2, 5, 15):
        rows = [
            make_context(n, [pos % period for pos in range(15)]) for n in range(120)
        ]
        table = pa.Table.from_pylist(rows)
        token_counts = pa.Table.from_batches(
            passage_search.count_tokens(table.to_batches())
        )
        query_table = passage_search.with_probes(table, token_counts, 8, 0.7)
        query_probes = set(
            zip(query_table["doc_rank"].to_pylist(), query_table["probe"].to_pylist())
        )
        candidates, expected = (
            passage_search.holders_of(table, query_table).to_pylist(),
            set(),
        )
        for rank in range(len(rows)):
            candidate_probes = [
                candidate["probe"]
                for candidate in candidates
                if candidate["doc_rank"] == rank
            ]
            covered = get_covered_positions(
                rows, search_sources(table, table[rank : rank + 1], 8, 0.7)
            )
            assert all(
                any((row, probe) in query_probes for probe in candidate_probes)
                for row, _ in covered
            )
            expected |= covered
        assert (
            expected
            and get_covered_positions(rows, search_sources(table, table, 8, 0.7))
            == expected
        )


def test_frequent_phrase_is_searched_by_adjacent_rare_words(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_CONTEXTS_PER_TILE", 16)
    original_search = substring_dedup._searched
    max_candidate_counts = []

    def search_spy(queries_df, candidates_df, sizes_df, *args, **kwargs):
        max_candidate_counts.append(sizes_df.agg(F.max("n_holders")).first()[0] or 0)
        return original_search(queries_df, candidates_df, sizes_df, *args, **kwargs)

    # The passages and their edits are synthetic.
    phrase = [f"word{pos}" for pos in range(46)]
    texts = []
    for n in range(100):
        words = [f"a{n}", f"b{n}", *phrase, f"y{n}", f"z{n}"]
        texts += [
            (n, " ".join(words)),
            (100 + n, " ".join([*words[:25], f"x{n}", *words[26:]])),
        ]
    monkeypatch.setattr(substring_dedup, "_searched", search_spy)
    rows = dedup_passages(documents(spark, texts), chunk_bytes=10_000).collect()
    actual = {row.doc_id: [tuple(span) for span in row.passages] for row in rows}
    assert actual == {n: [(0, 50, n - 100)] if n >= 100 else [] for n in range(200)}
    assert max(max_candidate_counts) <= 16


def test_frequent_phrase_context_is_not_exploded_to_one_row_per_word(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_CONTEXTS_PER_TILE", 16)
    original_store = substring_dedup.store
    row_counts = []

    def store_spy(df):
        stored_df = original_store(df)
        row_counts.append(stored_df.count())
        return stored_df

    # The texts are synthetic. The shared phrase is just too short to count as a duplicate.
    texts = {
        n: f"{random_text(45, n)} {random_text(49, 1000)} {random_text(45, 500 + n)}"
        for n in range(200)
    }
    monkeypatch.setattr(substring_dedup, "store", store_spy)
    result = dedup_passages(documents(spark, [*texts.items(), (200, texts[150])]))
    assert dict(values(result, "doc_id", "text")) == texts | {200: ""}
    assert max(row_counts) < 20 * len(texts)


def test_token_lists_keep_all_tokens_shared_with_earlier_candidates():
    rng = Random(2)

    def make_contexts(vocabulary):
        return [
            (n % 3, rng.randint(-9, 9), rng.choices(vocabulary, k=6)) for n in range(40)
        ]

    def build_buckets(rows):
        chunks, ranks, tokens = zip(*rows)
        tokens = [np.array(seq, np.uint32).tobytes() for seq in tokens]
        table = pa.table({"chunk": chunks, "doc_rank": ranks, "tokens": tokens})
        lists = pa.Table.from_batches(token_lists.list_tokens(4, table.to_batches(15)))
        return [
            lists.filter(lists["bucket"].to_numpy() == bucket) for bucket in range(4)
        ]

    def to_row_set(table):
        return {tuple(row.values()) for row in table.to_pylist()}

    query_rows = make_contexts(range(2**32 - 90, 2**32))
    candidates = make_contexts(range(2**32 - 99, 2**32 - 9))
    probes = [(chunk, token, rank) for chunk, rank, seq in query_rows for token in seq]
    probe_table = pa.table(list(zip(*probes)), names=["anchor", "probe", "last_id"])
    actual_stats = set()
    actual_chunks = set()
    token_stats = {}
    for bucket, (query_lists, candidate_lists) in enumerate(
        zip(build_buckets(query_rows), build_buckets(candidates))
    ):
        shared = token_lists.shared_tokens(4, query_lists, candidate_lists)
        is_query = shared["is_asked"].to_numpy()
        bucket_probes = probe_table.filter(
            probe_table["probe"].to_numpy() % 4 == bucket
        )
        actual_stats |= to_row_set(
            token_lists.explode_token_lists(shared.filter(is_query))
        )
        actual_chunks |= to_row_set(
            token_lists.chunks_of(bucket_probes, shared.filter(~is_query))
        )
        for left_end, right_end in ((0, None), (None, 0)):
            assert (
                len(
                    token_lists.shared_tokens(
                        4, query_lists[:left_end], candidate_lists[:right_end]
                    )
                )
                == 0
            )
            assert (
                len(
                    token_lists.chunks_of(
                        bucket_probes[:left_end], candidate_lists[:right_end]
                    )
                )
                == 0
            )
    for _, rank, seq in candidates:
        for token in set(seq):
            count, min_rank, max_duplicates = token_stats.get(token, (0, rank, 0))
            token_stats[token] = (
                count + 1,
                min(min_rank, rank),
                max(max_duplicates, len(seq) - len(set(seq))),
            )
    expected = {
        (query_chunk, token, chunk)
        for query_chunk, token, last_id in probes
        for chunk, rank, seq in candidates
        if token in seq and rank < last_id
    }
    assert expected and actual_chunks == expected
    assert actual_stats == {
        (query_chunk, token, *token_stats[token]) for query_chunk, token, _ in expected
    }


def test_python_workers_receive_small_batches_and_only_texts_with_duplicates(
    spark, monkeypatch
):
    original_each_chunk = substring_dedup.each_chunk
    original_cut = substring_dedup._cut

    def each_chunk_with_size_check(batches):
        for batch in batches:
            assert batch.nbytes < 1_500_000
            yield from original_each_chunk([batch])

    def cut_with_null_check(rule, texts, spans):
        assert texts.is_valid().equals(spans.is_valid())
        return original_cut(rule, texts, spans)

    monkeypatch.setattr(substring_dedup, "each_chunk", each_chunk_with_size_check)
    monkeypatch.setattr(substring_dedup, "_cut", cut_with_null_check)
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(random_text(1000, n) for n in range(250))])
    )
    docs = documents(
        spark, [*texts.items(), (500, texts[100]), (501, f"so {texts[200]}")]
    )
    result = dedup_passages(docs.coalesce(1), chunk_bytes=100_000)
    assert dict(values(result, "doc_id", "text")) == texts | {500: "", 501: "so "}


def test_dedup_handles_empty_input_and_null_text(spark):
    assert values(dedup_passages(documents(spark, []))) == []
    assert values(dedup_passages(documents(spark, [(1, None)]))) == [(1, None, 0, [])]
