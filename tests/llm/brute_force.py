"""Brute-force reference implementations used to verify the corpus operators."""

import math
from collections import Counter
from itertools import combinations, groupby

import numpy as np


def tokenize(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def find_repeated_spans(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple], bytes]]:
    """Return each text's maximal spans covered by repeated windows, and its remaining bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        doc[i : i + window]
        for doc in encoded_texts
        for i in range(len(doc) - window + 1)
    )
    results = []
    for data in encoded_texts:
        repeat_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                repeat_mask[i : i + window] = True
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(data)), repeat_mask.__getitem__)
            if is_repeated
        ]
        remaining = np.frombuffer(data, np.uint8)[~repeat_mask].tobytes()
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def compute_text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(byte in b"#*$%&|<>" for byte in data)
    n_chars = len(b"".join(words).decode())
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return (tokens, in-vocabulary tokens, training tokens, smoothed log10 probability) per text."""
    counts = Counter(token for text in train_texts for token in [*tokenize(text), None])
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scores = []
    for tokens in ([*tokenize(text), None] for text in texts):
        score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        scores.append(
            (
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
                score,
            )
        )
    return scores


def find_near_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int
) -> dict[int, tuple[int, int]]:
    """Map each id to its shingle count and its connected component's minimum id (Jaccard >= 0.8)."""
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        ngrams = (
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        )
        shingles[doc_id] = set(filter(None, ngrams))
    components = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        min_size, max_size = sorted((len(shingles[left]), len(shingles[right])))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and components[left] != components[right]
        ):
            overlap = len(shingles[left] & shingles[right])
            if 5 * overlap >= 4 * (min_size + max_size - overlap):
                min_id, max_id = sorted((components[left], components[right]))
                components = {
                    doc_id: min_id if component == max_id else component
                    for doc_id, component in components.items()
                }
    return {doc_id: (len(shingles[doc_id]), components[doc_id]) for doc_id in texts}


def top_k_by_inner_product(
    ids: np.ndarray, vectors: np.ndarray, query_index: int, k: int
) -> list[int]:
    """Return the top ``k`` other ids by inner product with the query row; smaller ids win ties."""
    order = np.lexsort((ids, -(vectors * vectors[query_index]).sum(axis=1)))
    return ids[order[order != query_index][:k]].tolist()
