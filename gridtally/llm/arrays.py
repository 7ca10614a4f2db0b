"""Flat NumPy views of Arrow text columns, processed in chunks to bound task memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that chunks of short texts are bounded too.
_ROW_BYTES = 256


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the maximum size of Arrow batches sent to Python, unless it is already configured.

    A task holds several off-heap copies of each batch, in buffers sized to a power of two.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "15m")


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at zero."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_chunk_bounds(values: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges of texts or lists, each exceeding ``chunk_bytes`` by at most one row."""
    sizes = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    row_offsets = sizes_to_offsets(sizes.to_numpy() + _ROW_BYTES)[:-1]
    chunk_starts = np.flatnonzero(np.diff(row_offsets // chunk_bytes, prepend=-1))
    return pairwise([*chunk_starts.tolist(), len(values)])


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the size of their ``text`` column."""
    for batch in batches:
        for start, end in iter_chunk_bounds(batch["text"], chunk_bytes):
            yield batch[start:end]


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a non-null text column as an Arrow UDF, one chunk at a time."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in iter_chunk_bounds(texts, chunk_bytes):
                yield func(texts[start:end])
            # The worker is reused across tasks and would otherwise hold this memory in later stages.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(map_chunks, return_type)(text)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat binary array of the texts' ASCII-lowercased words, and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    is_empty = pc.binary_length(words).to_numpy() == 0
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    return words.filter(~is_empty), offsets - np.searchsorted(
        np.flatnonzero(is_empty), offsets
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts like ``split_lowercase_words``, replacing each word with its 64-bit hash."""
    words, offsets = split_lowercase_words(texts)
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes[encoded.indices.to_numpy()], offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    return values
