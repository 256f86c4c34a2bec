"""Byte-level BPE encoding and decoding with a given table of merge ranks."""

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from orderloom.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    to_binary,
    to_lists,
    to_strings,
    to_struct,
)
from orderloom.llm.frames import batched_arrow_udf, with_struct_fields
from orderloom.llm.merge_tree import NO_PAIR, merge_single_row, merge_rows

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TEXT_BYTES_PER_BATCH = 2**22
_CELLS_PER_STEP = 2**16
_MIN_VECTORIZED_ROWS = 32


class Vocabulary:
    """A BPE vocabulary whose merge ranks are also token ids. All 256 bytes must have a rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._pattern = regex.compile(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._pairs = {
            _pack_pair(ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pair_index = pd.Index(list(self._pairs), np.int64)
        self._pair_ranks = np.array([*self._pairs.values(), NO_PAIR])

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(line[0]): int(line[1]) for line in lines if line}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, running BPE only once per distinct pre-token."""
        matches = (
            self._pattern.findall(text, concurrent=False) for text in to_strings(texts)
        )
        pretokens = [pa.array(text_matches, pa.string()) for text_matches in matches]
        dict_encoded = pc.dictionary_encode(pa.concat_arrays(pretokens))
        ids = self._merge(*from_binary(dict_encoded.dictionary)).take(
            dict_encoded.indices
        )
        pretoken_offsets = lengths_to_offsets(np.array([len(row) for row in pretokens]))
        return to_lists(ids.values, ids.offsets.to_numpy()[pretoken_offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(ids.flatten())
        data, offsets = from_binary(tokens)
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return to_binary(data, offsets[lengths_to_offsets(lengths)])

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the token ids of each pre-token, batching BPE merges by merge tree width."""
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        widths = 2 ** np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths[lengths > 1]).tolist():
            group = np.flatnonzero(widths == width)
            for batch in slice_by_weight(widths[group], _CELLS_PER_STEP):
                positions = concat_ranges(offsets[group[batch]], lengths[group[batch]])
                is_byte = np.arange(width) < lengths[group[batch], None]
                rows = np.full(is_byte.shape, -1)
                rows[is_byte] = ids[positions]
                if len(rows) >= _MIN_VECTORIZED_ROWS:
                    rows = merge_rows(rows, self._ranks_of)
                else:
                    rows = np.array(
                        [merge_single_row(row, self._rank_of) for row in rows.tolist()]
                    )
                ids[positions] = rows[is_byte]
        token_positions = np.flatnonzero(ids >= 0)
        return to_lists(ids[token_positions], np.searchsorted(token_positions, offsets))

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pair_index.get_indexer(_pack_pair(left, right))]

    def _rank_of(self, left: int, right: int) -> int:
        return self._pairs.get(_pack_pair(left, right), NO_PAIR)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the encoding of each row's full ``text`` (empty for null or empty text).

    Each match of the vocabulary's pattern is encoded separately, regardless of length. There are
    no special tokens, and rank ties are broken by merging the leftmost pair first. Rows are encoded
    independently, without a shuffle, so null ids and duplicate rows need no special handling.
    """
    encode_udf = batched_arrow_udf(
        vocabulary.encode, "array<int>", _TEXT_BYTES_PER_BATCH
    )
    return docs.withColumn("token_ids", encode_udf("text"))


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    The output is binary because a token slice can end in the middle of a character. Null lists and
    null ids produce no bytes, and an out-of-range id raises an error.
    """
    return df.withColumn(
        "decoded", batched_arrow_udf(vocabulary.decode, "binary")("token_ids")
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_tokens`` to use one Python worker per task, not two."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return to_struct(token_ids=ids, decoded=vocabulary.decode(ids))

    schema = "token_ids array<int>, decoded binary"
    return with_struct_fields(
        docs, batched_arrow_udf(round_trip, schema, _TEXT_BYTES_PER_BATCH)("text")
    )


def _pack_pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Pack two token ids into one integer, which is negative if either id is negative."""
    return left << 32 | right
