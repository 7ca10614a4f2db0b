import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtally.llm import queries
from gridtally.llm.bpe import SPLIT_PATTERN, BytePairCodec, read_ranks, tokenize
from gridtally.llm.rank_queue import RankQueue, Vocabulary, merge_pre_tokens
from gridtally.sources.tables import Tables
from tests.llm.corpora import assert_preserves_rows, make_documents, generate_text
from tests.support import to_multiset, make_df, table_folder

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(spark, ranks) -> BytePairCodec:
    return BytePairCodec(spark, ranks)


@pytest.mark.parametrize("size", [1, 64, 65, 4097, 300_000])
def test_queue_pops_min_rank_with_sorted_positions(size):
    rng = random.Random(size)
    queue = RankQueue(size)
    pending = {}
    for _ in range(3000):
        assert bool(queue) == bool(pending)
        if pending and rng.random() < 0.4:
            rank, positions = queue.pop()
            assert (rank, list(positions)) == (min(pending), sorted(pending.pop(rank)))
            continue
        entries = [
            (rng.choice([0, size, rng.randrange(size)]), rng.randrange(50))
            for _ in "abc"
        ]
        queue.push(*np.array(entries).T)
        for rank, position in entries:
            pending.setdefault(rank, []).append(position)
        pending.pop(size, None)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), min_size=4, unique=True),
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=3),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, texts):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    texts.append("".join(texts))
    merged = merge_pre_tokens(pa.array(texts), Vocabulary.of(ranks))
    assert merged.to_pylist() == list(map(make_reference_encoder(ranks, ".+"), texts))


def test_round_trips_mixed_scripts_and_long_pre_tokens(spark, ranks, codec):
    rng = random.Random(0)
    fragments = [*"aé中ß😀٣½1 \n\t\r\x0b\x1c\x85\xa0\u2028\u3000\u0301'!"]
    fragments += ["'ll", "  ", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += [generate_text(0, 12_000).replace(" ", ""), "a" * 50_001, " " * 9000 + "x"]
    result = tokenize(make_documents(spark, texts), codec)
    encode = make_reference_encoder(ranks)
    for row in result.withColumn("again", codec.decode(F.col("ids"))).collect():
        assert (row.ids, row.again.decode()) == (encode(row.text), row.text)


def test_handles_edge_case_rows(odd, ranks, codec):
    result = tokenize(odd, codec, decode=True).collect()
    encode = make_reference_encoder(ranks)
    assert_preserves_rows(result, "ids", "n_tokens")
    for row in result:
        assert row.ids == encode(row.text or "") and row.n_tokens == len(row.ids)
        assert row.decoded.decode() == (row.text or "")


def test_handles_empty_input(empty, codec):
    assert tokenize(empty, codec, decode=True).collect() == []


def test_handles_invalid_utf8_null_arrays_and_unknown_ids(spark):
    codec = BytePairCodec(spark, SINGLE_BYTE_RANKS | {b"ab": 300})
    invalid_utf8_df = spark.range(1).select(
        codec.round_trip(F.unhex(F.lit("61FF")).cast("string"))
    )
    assert invalid_utf8_df.first()[0].decoded.decode() == "a\ufffd"
    ids_df = make_df(spark, "ids array<int>", [(None,), ([300, 99],)])
    assert to_multiset(ids_df.select(codec.decode(F.col("ids")))) == to_multiset(
        [(b"",), (b"abc",)]
    )
    with pytest.raises(Exception, match="has no token"):
        spark.range(1).select(codec.decode(F.lit([299]))).collect()
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec(spark, {b"a": 0})


def test_query_digests_match_tiktoken(spark, ranks):
    folder = table_folder("sf0.001")
    encode = make_reference_encoder(ranks)
    expected = []
    for doc in Tables(spark, folder)["documents"].collect():
        ids = encode(doc.text)
        digests = (
            hashlib.sha256(value.encode())
            for value in (",".join(map(str, ids)), doc.text)
        )
        expected.append(
            (doc.doc_id, len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert to_multiset(queries.token_round_trip(spark, folder)) == to_multiset(expected)


def test_encoding_batch_size_is_bounded(spark, codec):
    def get_batch_sizes(texts, vocabulary):
        return pa.array([len(texts)] * len(texts), pa.int32())

    texts_df = spark.range(64, numPartitions=1).select(
        F.rpad("id", 1 << 17, "a").alias("text")
    )
    rows = texts_df.select(
        codec._apply(get_batch_sizes, "int", F.col("text"))
    ).collect()
    assert len(rows) == 64 and max(rows)[0] << 17 <= 3 << 20
