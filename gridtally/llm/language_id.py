"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are bit-sliced: each slot is a bitmask with one bit per language. ANDing an n-gram's slots therefore
finds every language that contains it in one lookup. Matches are counted per text and language, then
corrected for the false positives expected from each filter's fill ratio.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.common.scratch import materialize
from gridtally.llm.arrays import (
    limit_arrow_batch_size,
    map_texts,
    offsets_to_parent_indices,
    split_batches,
    mix64,
    flatten_text_bytes,
)
from gridtally.llm.columns import pack_row, unpack_row, to_valid_utf8

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_GRAM_BYTES = 4
_NUM_HASHES = 2

# Map every non-letter ASCII byte to a space and leave all other bytes unchanged.
_SPACE = ord(" ")
_BYTE_NORMALISATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


class LanguageFilters(NamedTuple):
    """Per-language Bloom filters and false-positive rates, by descending training data size.

    Bit ``b`` of ``masks[row, slot]`` is that slot in the filter of language ``8 * row + b``.
    """

    languages: list[str]
    masks: np.ndarray
    false_positives: np.ndarray


def fit_filters(
    docs: DataFrame,
    max_ngrams: int = 1 << 16,
    max_frequency_ratio: float = 8.0,
    slot_bits: int = 19,
) -> LanguageFilters:
    """Fit one n-gram Bloom filter of ``2 ** slot_bits`` slots for each ``lang``.

    An n-gram is added if its relative frequency in the language is at least ``1 / max_ngrams``,
    which bounds the filter's load, and no other language uses it over ``max_frequency_ratio`` times
    as often, which excludes foreign quotations. Rows with a null text or language are ignored.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, 2 << 20):
            ngrams, text_indices = _extract_ngrams(chunk["text"])
            encoded_langs = chunk["lang"].dictionary_encode()
            packed_keys = (encoded_langs.indices.to_numpy().astype(np.int64) << 32)[
                text_indices
            ] | ngrams
            keys, counts = np.unique(packed_keys, return_counts=True)
            languages = encoded_langs.dictionary.take(keys >> 32)
            yield pa.record_batch(
                {"lang": languages, "gram": keys & 0xFFFFFFFF, "n": counts}
            )

    limit_arrow_batch_size(docs.sparkSession)
    counts = materialize(
        docs.select(F.col("lang").cast("string"), to_valid_utf8().alias("text"))
        .filter(F.isnotnull("lang"))
        .mapInArrow(count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = [
        row.lang
        for row in totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def build_filters(ngram_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_bloom_filter(ngrams.values.to_numpy(), slot_bits)
                for ngrams in ngram_lists
            ]
        )

    frequency = F.col("n") / F.col("total")
    filters = (
        counts.join(F.broadcast(totals), "lang")
        .filter(frequency * max_ngrams >= 1)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .filter(frequency * max_frequency_ratio >= F.col("highest"))
        .groupBy("lang")
        .agg(F.collect_list("gram").alias("grams"))
        .select("lang", F.arrow_udf(build_filters, "binary")("grams"))
    )
    masks = np.zeros((-(-len(languages) // 8), 1 << slot_bits), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for language, bits in filters.collect():
        lang_index = languages.index(language)
        slots = np.unpackbits(np.frombuffer(bits, np.uint8))
        masks[lang_index // 8] |= slots << lang_index % 8
        fill_ratios[lang_index] = slots.mean()
    return LanguageFilters(languages, masks, fill_ratios**_NUM_HASHES)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its corrected n-gram match rate as ``score``.

    Every row is returned and classified on its full text. Ties go to the language with the most
    training text. A text that is null or has no letters gets ``und`` with a score of zero, as does
    every text if ``filters`` contains no languages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(tuple(filters))

    def predict_languages(texts: pa.Array) -> pa.Array:
        languages, masks, false_positive_rates = broadcast_filters.value
        match_rates = np.zeros((len(texts), len(languages) + 1))
        match_rates[:, :-1] = _corrected_match_rates(texts, masks, false_positive_rates)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best = np.where(has_letter, match_rates.argmax(axis=1), len(languages))
        labels = pa.array([*languages, UNDETERMINED])
        scores = match_rates[np.arange(len(texts)), best]
        return pa.StructArray.from_arrays(
            [labels.take(best), scores], ["name", "score"]
        )

    predictions = pack_row(
        docs,
        best=map_texts(predict_languages, "name string, score double", to_valid_utf8()),
    )
    return unpack_row(
        predictions, lang_pred=F.col("best.name"), score=F.col("best.score")
    )


def _corrected_match_rates(
    texts: pa.Array, masks: np.ndarray, false_positive_rates: np.ndarray
) -> np.ndarray:
    """Estimate the n-gram match rate per text and language, corrected for false positives."""
    ngrams, text_indices = _extract_ngrams(texts)
    slots = _hash_to_slots(ngrams, masks.shape[1].bit_length() - 1)
    hits = np.zeros((len(texts), 8 * len(masks)))
    for row, row_masks in enumerate(masks):
        match_masks = np.bitwise_and.reduce([row_masks[indices] for indices in slots])
        mask_counts = np.bincount(
            text_indices << 8 | match_masks, minlength=len(texts) << 8
        )
        hits[:, 8 * row : 8 * row + 8] = mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
    ngram_counts = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
    match_rates = hits[:, : len(false_positive_rates)] / ngram_counts[:, None]
    return np.clip(
        (match_rates - false_positive_rates)
        / np.maximum(1 - false_positive_rates, 1e-9),
        0,
        1,
    )


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-grams of the lowercased, space-padded words, each with its text index."""
    lowercased = pc.utf8_lower(texts).cast(pa.string())
    data, offsets = flatten_text_bytes(
        pc.binary_join_element_wise(" ", lowercased, " ", "")
    )
    data = _BYTE_NORMALISATION_TABLE[data]
    is_extra_space = np.append(False, (data[1:] == _SPACE) & (data[:-1] == _SPACE))
    is_extra_space[offsets[:-1]] = False
    data = data[~is_extra_space]
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)

    text_indices = offsets_to_parent_indices(offsets)
    count = max(len(data) - _GRAM_BYTES + 1, 0)
    ngrams = np.zeros(count, np.uint32)
    for shift in range(_GRAM_BYTES):
        ngrams = ngrams << 8 | data[shift : shift + count]
    within_text = text_indices[:count] == text_indices[len(text_indices) - count :]
    return ngrams[within_text], text_indices[:count][within_text]


def _hash_to_slots(ngrams: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    hashes, slots = ngrams.astype(np.uint64), []
    for _ in range(_NUM_HASHES):
        hashes = mix64(hashes)
        slots.append((hashes >> np.uint64(64 - slot_bits)).view(np.int64))
    return slots


def _build_bloom_filter(ngrams: np.ndarray, slot_bits: int) -> bytes:
    slots = np.zeros(1 << slot_bits, bool)
    slots[np.concatenate(_hash_to_slots(ngrams, slot_bits))] = True
    return np.packbits(slots).tobytes()
