"""Train a recurrent language model on a full corpus and score whole documents with it.

A text is tokenized into ASCII-lowercased words followed by one end-of-sequence (EOS) token. The most
frequent words have their own token ids. Every other word is bucketed by its first bytes and gets a
share of the bucket's probability based on its exact corpus count, so the model covers every word.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.common.scratch import materialize
from gridtally.llm import gru
from gridtally.llm.arrays import (
    split_lowercase_words,
    sizes_to_offsets,
    offsets_to_parent_indices,
    split_batches,
    flatten_text_bytes,
)
from gridtally.llm.columns import text_or_empty

# Token id layout: EOS, then the rare-word buckets (a prime number), then the frequent words.
_NUM_RARE_WORD_BUCKETS = 761
_FIRST_WORD_ID = 1 + _NUM_RARE_WORD_BUCKETS

_SMOOTHING = 0.5

# Longer words are never broadcast, which bounds the broadcast size.
_BROADCAST_WORD_BYTES = 64

_CHUNK_BYTES = 4 << 20


class LanguageModel(NamedTuple):
    """A trained model. ``counts`` is a materialized table of every word with its count ``n``.

    ``masses`` holds each token id's smoothed count; each bucket's includes one unknown word.
    """

    counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    shortlist: pa.Array
    masses: np.ndarray
    network: gru.Network


def train_language_model(
    docs: DataFrame,
    hidden_size: int = 16,
    split_weights: Sequence[int] = (1, 3, 12),
    learning_rate: float = 0.02,
    seed: int = 0,
) -> LanguageModel:
    """Count every word in the corpus and train a GRU of ``hidden_size`` units on all texts.

    The texts are split by hash in proportion to ``split_weights``. For each split in turn, every
    task trains the current network on its own partition, and the parameters are averaged, weighted
    by token count. They therefore depend slightly on the input partitioning; word counts do not.

    Null texts are treated as empty and duplicate rows are counted each time. Empty input returns an
    untrained model.
    """
    split_bucket = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(sum(split_weights))
    )
    texts = docs.select(text_or_empty().alias("text"), split_bucket.alias("lot"))
    model = _init_unigram_model(texts.select("text"), hidden_size, seed)
    for low, high in pairwise(accumulate(split_weights, initial=0)):
        split_texts = texts.filter(F.col("lot").between(low, high - 1)).select("text")
        model = model._replace(
            network=_train_and_average(split_texts, model, learning_rate)
        )
    return model


def score_documents(
    docs: DataFrame, model: LanguageModel, max_broadcast_words: int = 1 << 18
) -> DataFrame:
    """Return doc_id, n_tokens, n_known (tokens seen in training), base_score and score per row.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is the unigram
    log10 probability, with add-0.5 smoothing and one shared entry for all unknown tokens. Counts for
    up to ``max_broadcast_words`` words are broadcast and the rest are joined, so frequent words are
    never shuffled. A null or empty text is scored as a single EOS token. Rows with null or
    duplicate ids are scored like any other.
    """
    frequent_words = _select_frequent_words(model.counts, max_broadcast_words)
    words = frequent_words["word"].combine_chunks()
    word_log_counts = np.log10(frequent_words["n"].to_numpy() + _SMOOTHING)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (words, _words_to_ids(words, model.shortlist), word_log_counts)
    )
    score_batch = partial(
        _score_batch, model.network, model.shortlist, np.log10(model.masses)
    )
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_listed long,"
        " log_counts double, log_masses double, unlisted array<binary>, log_ids double"
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    scored = texts.mapInArrow(
        lambda batches: (
            score_batch(broadcast_vocab.value, batch) for batch in batches
        ),
        schema,
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_word_stats = (
        scored.select("row", F.explode("unlisted").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + _SMOOTHING)).alias("logs"),
        )
    )
    doc_stats = scored.join(rare_word_stats, "row", "left").fillna(
        0, ["n_rare", "logs"]
    )
    num_known_words = F.col("n_listed") + F.col("n_rare")
    log_counts = (
        F.col("log_counts")
        + F.col("logs")
        + (F.col("n_tokens") - 1 - num_known_words) * np.log10(_SMOOTHING)
        + np.log10(model.texts + _SMOOTHING)
    )
    log_total = np.log10(model.tokens + _SMOOTHING * (model.distinct_tokens + 1))
    return doc_stats.select(
        "doc_id",
        "n_tokens",
        (num_known_words + int(model.texts > 0)).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("log_ids") + log_counts - F.col("log_masses")).alias("score"),
    )


def _init_unigram_model(texts: DataFrame, hidden_size: int, seed: int) -> LanguageModel:
    """Build the word counts and vocabulary, and initialize the network to unigram frequencies."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _CHUNK_BYTES):
            words, counts = pc.value_counts(
                split_lowercase_words(chunk["text"])[0]
            ).flatten()
            yield pa.record_batch(
                {"word": words, "id": _rare_word_bucket_ids(words), "n": counts}
            )

    counts = materialize(
        texts.mapInArrow(count_words, "word binary, id int, n long")
        .groupBy("word", "id")
        .agg(F.sum("n").alias("n"))
    )
    buckets = (
        counts.groupBy("id")
        .agg(F.sum("n").alias("n"), F.count("*").alias("words"))
        .collect()
    )
    frequent_words = (
        counts.filter(F.length("word") <= _BROADCAST_WORD_BYTES)
        .orderBy(F.desc("n"), "word")
        .take(gru.VOCAB_SIZE - _FIRST_WORD_ID)
    )
    num_texts = texts.count()
    masses = np.full(gru.VOCAB_SIZE, 1e-9)
    masses[:_FIRST_WORD_ID] = _SMOOTHING
    masses[gru.EOS_ID] += num_texts
    for bucket in buckets:
        masses[bucket.id] += bucket.n + _SMOOTHING * bucket.words
    for token_id, row in enumerate(frequent_words, _FIRST_WORD_ID):
        masses[token_id] = row.n + _SMOOTHING
        masses[row.id] -= masses[token_id]
    return LanguageModel(
        counts=counts.select("word", "n"),
        texts=num_texts,
        tokens=num_texts + sum(bucket.n for bucket in buckets),
        distinct_tokens=(num_texts > 0) + sum(bucket.words for bucket in buckets),
        shortlist=pa.array([row.word for row in frequent_words], pa.binary()),
        masses=masses,
        network=gru.init_network(masses, hidden_size, seed),
    )


def _train_and_average(
    texts: DataFrame, model: LanguageModel, learning_rate: float
) -> gru.Network:
    """Train one network per partition and average the parameters, weighted by token count."""
    initial_network = model.network
    shortlist = model.shortlist

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            split_lowercase_words(chunk["text"]) for chunk in split_batches(batches)
        )
        token_streams = (
            np.insert(_words_to_ids(words, shortlist), offsets[1:], gru.EOS_ID)
            for words, offsets in tokenized
        )
        network, num_tokens = gru.train(initial_network, token_streams, learning_rate)
        if num_tokens:
            # The last element sums to the total token count, the denominator of the average.
            weighted = num_tokens * np.concatenate(
                [*map(np.ravel, network), [1]], dtype=float
            )
            yield pa.record_batch(
                {"place": np.arange(len(weighted)), "weighted": weighted}
            )

    sums = (
        texts.mapInArrow(train_partition, "place long, weighted double")
        .groupBy("place")
        .sum("weighted")
    )
    totals = sums.toArrow().sort_by("place")["sum(weighted)"].to_numpy()
    if not len(totals):
        return initial_network
    means = (totals / totals[-1]).astype(np.float32)
    bounds = pairwise(sizes_to_offsets([param.size for param in initial_network]))
    return gru.Network(
        *(
            means[start:end].reshape(param.shape)
            for param, (start, end) in zip(initial_network, bounds)
        )
    )


def _select_frequent_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Select up to ``max_words`` top words, using a count threshold to avoid a full sort."""
    short_words = counts.filter(F.length("word") <= _BROADCAST_WORD_BYTES)
    histogram = (
        short_words.groupBy("n").count().orderBy(F.desc("n")).limit(max_words).toArrow()
    )
    num_bins = np.searchsorted(
        np.cumsum(histogram["count"].to_numpy()), max_words, "right"
    )
    is_frequent = (
        F.col("n") >= histogram["n"][num_bins - 1].as_py() if num_bins else F.lit(False)
    )
    return short_words.filter(is_frequent).toArrow()


def _rare_word_bucket_ids(words: pa.Array) -> np.ndarray:
    """Hash each word's first three bytes to the bucket id used if it is not in the shortlist."""
    data, offsets = flatten_text_bytes(words)
    prefixes = np.zeros(len(words), np.int32)
    for i in range(3):
        prefixes = prefixes << 8 | data[np.minimum(offsets[:-1] + i, offsets[1:] - 1)]
    return 1 + prefixes % _NUM_RARE_WORD_BUCKETS


def _words_to_ids(words: pa.Array, shortlist: pa.Array) -> np.ndarray:
    """Map each word to its token id."""
    indices = pc.index_in(words, shortlist).fill_null(-1).to_numpy()
    return np.where(
        indices < 0, _rare_word_bucket_ids(words), _FIRST_WORD_ID + indices
    ).astype(np.int16)


def _score_batch(
    network: gru.Network,
    shortlist: pa.Array,
    log_masses: np.ndarray,
    listed: tuple[pa.Array, np.ndarray, np.ndarray],
    batch: pa.RecordBatch,
) -> pa.RecordBatch:
    """Compute the score terms that do not need the counts of non-broadcast words.

    ``listed`` holds the broadcast words with their token ids and log counts. Texts are tokenized in
    chunks, and the network then scores the whole batch at once.
    """
    listed_words, listed_ids, listed_log_counts = listed
    token_streams, chunk_stats = [], []
    for chunk in split_batches([batch], _CHUNK_BYTES):
        words, offsets = split_lowercase_words(chunk["text"])
        indices = pc.index_in(words, listed_words).fill_null(-1).to_numpy()
        listed_indices = indices[indices >= 0]
        unlisted_positions = np.flatnonzero(indices < 0)
        unlisted_words = words.take(unlisted_positions)
        unlisted_offsets = unlisted_positions.searchsorted(offsets)
        ids = np.empty(len(words), np.int16)
        ids[indices >= 0], ids[unlisted_positions] = listed_ids[
            listed_indices
        ], _words_to_ids(unlisted_words, shortlist)
        token_streams.append(np.insert(ids, offsets[1:], gru.EOS_ID))
        starts = offsets[:-1] + np.arange(len(chunk))
        log_counts = np.bincount(
            offsets_to_parent_indices(offsets - unlisted_offsets),
            listed_log_counts[listed_indices],
            len(chunk),
        )
        columns = {
            "doc_id": chunk["doc_id"],
            "n_tokens": np.diff(offsets) + 1,
            "n_listed": np.diff(offsets - unlisted_offsets),
            "log_counts": log_counts.astype(float),
            "log_masses": np.add.reduceat(log_masses[token_streams[-1]], starts),
            "unlisted": pa.ListArray.from_arrays(
                unlisted_offsets.astype(np.int32), unlisted_words
            ),
        }
        chunk_stats.append(pa.record_batch(columns))
    doc_stats = pa.concat_batches(chunk_stats)
    offsets = sizes_to_offsets(doc_stats["n_tokens"].to_numpy())
    log_likelihoods = gru.log_likelihoods(
        network, np.concatenate(token_streams), offsets
    ) / np.log(10)
    return doc_stats.append_column("log_ids", pa.array(log_likelihoods))
