import hashlib
import os
import random
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm import bwt, queries, repeats
from gridtally.llm.repeats import remove_repeats
from gridtally.sources.tables import Tables
from tests.llm.brute_force import find_repeated_spans
from tests.llm.corpora import (
    assert_preserves_rows,
    make_documents,
    replace_random_words,
    generate_text,
)
from tests.support import to_multiset, make_df, table_folder

STRINGS = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=20).map(bytes)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4)


def assert_matches_brute_force(rows: list, window: int) -> None:
    actual = [([tuple(span) for span in row.spans], row.kept) for row in rows]
    assert actual == find_repeated_spans([row.text for row in rows], window)


@settings(deadline=None, max_examples=300)
@given(SHARDS, st.integers(1, 25))
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    transforms, suffixes = [], []
    for strings in shards:
        symbols = [
            symbol
            for string in strings
            for symbol in (*(byte + 1 for byte in string), bwt.END)
        ]
        transform, suffix_array = bwt.transform(np.array(symbols, np.uint16))
        assert list(suffix_array) == sorted(
            range(len(symbols)), key=lambda start: symbols[start:]
        )
        transforms.append(transform)
        suffixes += [
            symbols[start : symbols.index(bwt.END, start)][:depth]
            for start in suffix_array
        ]

    merged = bwt.merge(transforms, depth)
    assert sorted(merged.interleave) == list(range(len(suffixes)))
    assert [suffixes[row] for row in merged.interleave] == sorted(suffixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in pairwise(sorted(suffixes))
    ]
    assert list(merged.common) == [0, *lcp_lengths]


def test_repeat_must_span_full_window_within_one_document(spark):
    texts = [
        "1abcde2",
        "3abcde4",
        "5vwxy6",
        "7vwxy8",
        "..klm",
        "no..",
        "klmno",
        "qqqqq",
        "rrrrrr",
    ]
    result = remove_repeats(make_documents(spark, texts), 5).orderBy("doc_id").collect()
    assert [row.kept.decode() for row in result] == ["12", "34", *texts[2:8], ""]
    assert result[0].spans == [(1, 6)]


@pytest.mark.parametrize(
    ("window", "merge_segments"), [(1, 2048), (14, 2048), (14, 30), (14, 0)]
)
def test_removes_dense_repeats_for_any_hot_anchor_threshold(
    spark, window, merge_segments
):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(60)] + [
        "c"
    ]
    result = remove_repeats(
        make_documents(spark, texts).repartition(4), window, False, merge_segments
    )
    assert_matches_brute_force(result.collect(), window)


def test_removes_shared_passages_duplicates_and_repeats_in_long_text(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    passage = generate_text(0, 90)
    long_text = generate_text(1, 30_000)
    texts = [
        f"{generate_text(seed, 60)} {passage} {generate_text(-seed, 9)}"
        for seed in range(2, 130)
    ]
    texts += [
        replace_random_words(generate_text(200, 400), 3, seed) for seed in range(6)
    ] + [generate_text(201, 200)] * 40
    texts += [long_text + long_text[32_500:33_100], long_text[65_400:65_800]]
    assert_matches_brute_force(
        remove_repeats(make_documents(spark, texts)).collect(), 400
    )


def test_heavily_duplicated_row_is_excluded_from_bwt_merge(spark):
    hot_text = generate_text(1, 200)
    rare_text = generate_text(2, 200)
    rows = [(0, hot_text)] * 300 + [
        (1, hot_text[300:900]),
        (2, rare_text),
        (3, replace_random_words(rare_text, 1, 0)),
    ]
    docs = make_df(spark, "doc_id long, text string", rows)
    with mock.patch.object(
        repeats, "_merged_repeats", wraps=repeats._merged_repeats
    ) as merge_spy:
        result = remove_repeats(docs, merge_segments=20)
    assert_matches_brute_force(result.collect(), 400)
    assert (
        0
        < max(to_multiset(merge_spy.call_args.args[0].select("anchor")).values())
        <= 20
    )


def test_hash_matched_windows_are_merged_into_runs(spark):
    rows = [
        (0, 1, 500, b"0123456789"),
        (0, 2, 1, b"abcde-vwxyz"),
        (0, 3, 1, b"+vwxyzabcde"),
    ]
    variants = make_df(
        spark, "anchor long, content long, copies long, text binary", rows
    )
    runs = repeats._find_repeats_by_hash(variants, 3).select("content", "first", "end")
    assert to_multiset(runs) == to_multiset(
        [(1, 0, 10), (2, 0, 5), (2, 6, 11), (3, 1, 6), (3, 6, 11)]
    )


def test_spans_can_expand_to_utf8_character_boundaries(spark):
    docs = make_documents(spark, ["1éabcdä2", "3©abcdö4"])
    result = remove_repeats(docs, 4, whole_characters=True).select("kept")
    assert to_multiset(result) == to_multiset([(b"12",), (b"34",)])


def test_handles_edge_case_rows(odd):
    result = remove_repeats(odd).collect()
    assert_preserves_rows(result, "spans", "kept")
    assert_matches_brute_force(result, 400)


def test_handles_empty_input(empty):
    assert remove_repeats(empty).collect() == []


def test_query_digests_match_brute_force(spark):
    folder = table_folder("sf0.001")
    docs = Tables(spark, folder)["documents"].collect()
    expected = []
    for doc, (spans, remaining) in zip(
        docs, find_repeated_spans([doc.text for doc in docs], 400)
    ):
        size = len(doc.text.encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append((doc.doc_id, size, size - len(remaining), len(spans), digest))
    assert to_multiset(queries.repeated_passages(spark, folder)) == to_multiset(
        expected
    )
