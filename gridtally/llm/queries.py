"""Queries that run the corpus operators on Parquet tables, each taking ``(spark, folder)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.common.scratch import materialize
from gridtally.llm import (
    bpe,
    language_id,
    language_model,
    mixing,
    neighbour_vote,
    rules,
    sharding,
)
from gridtally.llm.columns import replicate_rows, text_or_empty
from gridtally.llm.near_duplicates import near_duplicate_groups
from gridtally.llm.permutation_index import build_index, search
from gridtally.llm.repeats import remove_repeats
from gridtally.sources.tables import Tables

NUM_SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)


def load_multilingual_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.BytePairCodec:
    """Load the multilingual BPE codec from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.BytePairCodec(
        spark, bpe.read_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken")
    )


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled doc_id with its quality as ``label``."""
    return Tables(spark, folder)["labels"].select(
        "doc_id", F.col("quality").alias("label")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte windows, and hash the remainder."""
    deduplicated = remove_repeats(_read_documents(spark, folder), window=400)
    n_removed = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated.select(
        "doc_id",
        (F.length("kept") + n_removed).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's text statistics and whether it passes the base and style rules."""
    docs = _read_documents(spark, folder)
    profiles = rules.profile_rules(docs, rules.STYLE_RULES)
    stats = rules.text_statistics(F.col("text"))
    n_words = F.col("n_words")
    base_failed = rules.is_too_short(n_words) | rules.is_too_repetitive(
        F.col("n_repeat_words"), n_words
    )
    passes_rules = F.when(base_failed, False).otherwise(
        F.isnull(rules.first_failed_rule(F.col("text"), profiles))
    )
    return docs.withColumns(stats).select(
        "doc_id", *stats, base_failed.alias("base_failed"), passes_rules.alias("kept")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a k-NN classifier, holding out a third of the labels."""
    docs = _read_documents(spark, folder)
    held_out = _is_held_out(folds=3, fold=1)
    model = neighbour_vote.fit_knn(
        docs, quality_labels(spark, folder).filter(~held_out)
    )
    scored = neighbour_vote.classify(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a recurrent model trained on 80% of the documents."""
    docs = _read_documents(spark, folder)
    held_out = _is_held_out(folds=5, fold=1)
    model = language_model.train_language_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% word-bigram overlap threshold."""
    return near_duplicate_groups(
        _read_documents(spark, folder), width=2, percent=80
    ).drop("key")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 embeddings by inner product for each vec_id divisible by 20."""
    vectors = Tables(spark, folder)["embeddings"]
    return search(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), count=20
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 equally weighted shards, and report their shard if one were added."""
    content = text_or_empty().cast("binary")
    doc_sizes = _read_documents(spark, folder).select(
        "doc_id",
        (F.length(content).cast("long") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assignments = sharding.assign_shards(
        materialize(doc_sizes), [1] * NUM_SHARDS, ties=["text_crc32"]
    )
    return assignments.withColumn(
        "grown_shard", sharding.shard_for_key(F.col("doc_id"), [1] * (NUM_SHARDS + 1))
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    codec = load_multilingual_codec(spark)
    return bpe.tokenize(_read_documents(spark, folder), codec, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document, with cyclic source weights 5, 2, 1 and up to 3 repeats."""
    docs = _read_documents(spark, folder, "source")
    plan = mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), max_repeats=3
    )
    expanded_plan = replicate_rows(plan, "rows")
    sampled_words = F.col("size") * F.expr("(copies + nth) div `rows`")
    return expanded_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with n-gram filters fitted on 75% of the documents."""
    docs = _read_documents(spark, folder, "lang")
    held_out = _is_held_out(folds=4, fold=2)
    filters = language_id.fit_filters(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs.drop("lang"), filters)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _read_documents(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    return Tables(spark, folder)["documents"].select("doc_id", "text", *extra_cols)


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether doc_id hashes to the fold excluded from training; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )
