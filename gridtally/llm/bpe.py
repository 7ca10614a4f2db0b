"""Byte-level byte-pair encoding (BPE) and decoding of columns, using a table of merge ranks.

Words repeat often, so each task reads a few megabytes at a time, pre-tokenizes and merges each
distinct word in that chunk once, and reassembles the encoded texts from the results.
"""

import base64
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.arrays import (
    map_texts,
    sizes_to_offsets,
    iter_chunk_bounds,
    flatten_text_bytes,
)
from gridtally.llm.columns import pack_row, unpack_row, to_valid_utf8
from gridtally.llm.rank_queue import Vocabulary, merge_pre_tokens

# Matches contractions, then letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible leading bytes of a UTF-8 whitespace character. A space before any other byte always
# starts a pre-token, so the text on either side can be pre-tokenized independently.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Encoding a chunk uses roughly 40 times its size in memory.
_ENCODE_CHUNK_BYTES = 3 << 20
_DECODE_CHUNK_IDS = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Read merge ranks from a local file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class BytePairCodec:
    """Encodes and decodes columns using fixed merge ranks, with no special tokens and no shuffle."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        self._shared = spark.sparkContext.broadcast(tuple(Vocabulary.of(ranks)))

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids, treating null as empty and invalid UTF-8 as U+FFFD."""
        return self._apply(_encode, "array<int>", to_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes, treating a null array as empty. An unknown id fails the job."""
        return self._apply(
            _decode, "binary", F.coalesce(ids, F.array()).cast("array<int>")
        )

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""
        return self._apply(
            _round_trip, "ids array<int>, decoded binary", to_valid_utf8(text)
        )

    def _apply(self, func, return_type: str, column: Column) -> Column:
        broadcast_vocab = self._shared
        return map_texts(
            lambda chunk: func(chunk, Vocabulary(*broadcast_vocab.value)),
            return_type,
            column,
            _ENCODE_CHUNK_BYTES,
        )


def tokenize(
    docs_df: DataFrame, codec: BytePairCodec, decode: bool = False
) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` columns, plus the ``decoded`` bytes if ``decode`` is true.

    Every row is kept and encoded independently, without truncation. Null or empty text has no ids.
    """
    text = F.col("text")
    encoded = (
        codec.round_trip(text) if decode else F.struct(codec.encode(text).alias("ids"))
    )
    packed_df = pack_row(docs_df, coded=encoded)
    fields = {
        name: F.col(f"coded.{name}")
        for name in packed_df.schema["coded"].dataType.names
    }
    return unpack_row(packed_df, **fields, n_tokens=F.size("coded.ids").cast("long"))


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    words, text_offsets = _split_before_spaces(texts)
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    pre_token_lists = pa.array(
        map(regex.compile(SPLIT_PATTERN).findall, distinct_words), pa.list_(pa.string())
    )
    pre_tokens = pre_token_lists.flatten().dictionary_encode()
    merged_ids = merge_pre_tokens(pre_tokens.dictionary, vocabulary)
    ids_by_word = _concat_lists(
        merged_ids.take(pre_tokens.indices), pre_token_lists.offsets
    )
    return _concat_lists(ids_by_word.take(words.indices), text_offsets)


def _split_before_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before each space guaranteed to start a pre-token; return words and per-text offsets."""
    data, offsets = flatten_text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: max(len(data) - 1, 0)] = (
        data[:-1] == ord(" ")
    ) & ~_MAY_START_WHITESPACE[data[1:]]
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words.dictionary_encode(), boundaries.searchsorted(offsets)


def _concat_lists(lists: pa.Array, group_offsets: pa.Array | np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive group offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _decode(lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    texts = []
    for chunk_start, chunk_end in iter_chunk_bounds(lists, _DECODE_CHUNK_IDS):
        tokens = vocabulary.tokens.take(lists[chunk_start:chunk_end].flatten())
        if tokens.null_count:
            raise ValueError("an id has no token")
        data, token_offsets = flatten_text_bytes(tokens)
        text_offsets = token_offsets[
            sizes_to_offsets(lists[chunk_start:chunk_end].value_lengths().to_numpy())
        ]
        texts += [data[start:stop].tobytes() for start, stop in pairwise(text_offsets)]
    return pa.array(texts, pa.binary())


def _round_trip(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = _encode(texts, vocabulary)
    return pa.StructArray.from_arrays(
        [ids, _decode(ids, vocabulary)], ["ids", "decoded"]
    )
