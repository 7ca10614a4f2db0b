"""A k-nearest-neighbours (k-NN) text classifier based on latent semantic analysis (LSA).

The features are hashed words, byte-class trigrams (shapes), and frequency histograms of words and
word bigrams. They are weighted by inverse document frequency (IDF) and projected onto the top
singular vectors of the labelled sample. Neighbours are found by exact brute-force search.
"""

import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.common.joins import attach
from gridtally.llm.arrays import (
    limit_arrow_batch_size,
    map_texts,
    mix64,
    flatten_text_bytes,
    hash_words,
)
from gridtally.llm.columns import text_or_empty

# Byte classes for shape features. Lower-case letters and all other bytes share a default class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "|/\\_=~-",
    "#$%&*+@^",
    "\"'`()<>[]{}",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.select(
    [np.isin(np.arange(256), list(chars.encode())) for chars in _BYTE_CLASSES],
    range(1, _NUM_BYTE_CLASSES),
).astype(np.uint16)

_SHAPE_TERMS = _NUM_BYTE_CLASSES**3
_WORD_TERMS = 1024
_RECURRENCE_TERMS = 8
NUM_TERMS = _SHAPE_TERMS + _WORD_TERMS + 2 * _RECURRENCE_TERMS

_TEXTS_PER_BLOCK = 128


class KnnModel(NamedTuple):
    """The LSA projection matrix, with the L2-normalised training vectors and their labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_knn(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 4096, dimensions: int = 64
) -> KnnModel:
    """Fit a k-NN model on at most ``sample_rows`` labelled documents, sampled by id hash.

    ``labels`` has the columns doc_id and label (0 or 1). Null labels and ids are ignored, and
    multiple labels for the same id are averaged. The sample size also caps the model that is later
    broadcast at ``sample_rows + NUM_TERMS`` vectors.
    """
    valid_labels = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.avg(F.col("label").cast("double")).alias("label"))
    sampled_labels = attach(valid_labels, docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_rows
    )

    def pack_term_weights(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in term_weights(texts)], pa.binary())

    sample = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select(
            "doc_id",
            "label",
            map_texts(pack_term_weights, "binary", F.col("text")).alias("terms"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        flatten_text_bytes(sample["terms"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, NUM_TERMS)
    )
    idf = 1 + np.log((1 + len(features)) / (1 + np.count_nonzero(features, axis=0)))
    components = _top_singular_vectors(
        _l2_normalise(features * idf.astype(np.float32)), dimensions
    )
    projection = idf[:, None] * components
    return KnnModel(
        projection, _l2_normalise(features @ projection), sample["label"].to_numpy()
    )


def classify(docs: DataFrame, model: KnnModel, voters: int = 15) -> DataFrame:
    """Add ``score``, the weighted mean label of the ``voters`` nearest neighbours, and ``predicted``.

    Neighbours are weighted by cosine similarity, and ties at the cutoff are included. ``predicted``
    is 1 if the score is at least 0.5, else 0. A text with no similar neighbour, such as a null or
    empty text, gets the mean training label, or 0.5 if there are no labels. All rows are preserved.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    prior = float(model.labels.mean()) if len(model.labels) else 0.5

    def score_batch(texts: pa.Array) -> pa.Array:
        projection, vectors, labels = broadcast_model.value
        embeddings = _l2_normalise(term_weights(texts) @ projection)
        scores = np.full(len(texts), prior)
        for start in range(0, len(texts), _TEXTS_PER_BLOCK):
            block = slice(start, start + _TEXTS_PER_BLOCK)
            weights = np.maximum(embeddings[block] @ vectors.T, 0)
            if len(labels) > voters:
                weights *= (
                    weights >= np.partition(weights, -voters)[:, -voters, None] - 1e-12
                )
            total_weight = weights.sum(axis=1)
            np.divide(
                weights @ labels,
                total_weight,
                out=scores[block],
                where=total_weight > 0,
            )
        return pa.array(scores.round(12))

    score = map_texts(score_batch, "double", text_or_empty())
    return docs.withColumn("score", score).withColumn(
        "predicted", F.expr("int(score >= 0.5)")
    )


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per text: the square roots of term frequencies normalised per feature group."""
    data, byte_offsets = flatten_text_bytes(texts)
    classes = _BYTE_TO_CLASS[data]
    shapes = (
        classes[:-2] * _NUM_BYTE_CLASSES + classes[1:-1]
    ) * _NUM_BYTE_CLASSES + classes[2:]
    hashes, word_offsets = hash_words(texts)
    features = np.empty((len(texts), NUM_TERMS), np.float32)
    for row, (start, end), (word_start, word_end) in zip(
        features, pairwise(byte_offsets), pairwise(word_offsets)
    ):
        words = hashes[word_start:word_end]
        feature_groups = (
            np.bincount(shapes[start : max(start, end - 2)], minlength=_SHAPE_TERMS),
            np.bincount(words.view(np.int64) % _WORD_TERMS, minlength=_WORD_TERMS),
            _frequency_histogram(words),
            _frequency_histogram(mix64(words[:-1]) + words[1:]),
        )
        row[:] = np.concatenate(
            [counts / max(counts.sum(), 1) for counts in feature_groups]
        )
    return np.sqrt(features, out=features)


def _frequency_histogram(items: np.ndarray) -> np.ndarray:
    """Count item occurrences in log2 frequency buckets: 1, 2-3, 4-7, and so on."""
    counts = np.unique(items, return_counts=True)[1]
    buckets = np.minimum(np.frexp(counts)[1], _RECURRENCE_TERMS) - 1
    return np.bincount(buckets, counts, _RECURRENCE_TERMS)


def _top_singular_vectors(matrix: np.ndarray, num_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], num_components + 16), matrix.dtype
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    return (
        basis @ np.linalg.svd(matrix @ basis, full_matrices=False)[2][:num_components].T
    )


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm in place, leaving zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)
