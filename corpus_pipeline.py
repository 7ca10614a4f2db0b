"""Corpus pipeline: quality filtering, near and substring deduplication, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of Parquet tables, and
processes the full output of the previous stage. All but the last preserve the input columns,
including extra columns of any name. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.common.scratch import temporary_folder, materialize
from gridtally.llm.bpe import tokenize
from gridtally.llm.columns import pack_row, unpack_row
from gridtally.llm.mixing import cyclic_weights, mix
from gridtally.llm.near_duplicates import drop_near_duplicates
from gridtally.llm.neighbour_vote import classify, fit_knn
from gridtally.llm.queries import (
    SOURCE_WEIGHTS,
    load_multilingual_codec,
    quality_labels,
)
from gridtally.llm.repeats import remove_repeats
from gridtally.sources.tables import Tables

# Targets passages over 50 words, assuming 4 bytes per short word including its space.
MIN_DUPLICATE_BYTES = 200


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a k-NN quality classifier, keeping all of them if none is labelled.

    Predictions depend only on the full text, so duplicate rows get the same result. Ties keep the
    row. Null or empty texts are kept if at least half of the labelled texts are positive.
    """
    knn_model = fit_knn(docs, quality_labels(spark, sf_dir))
    return unpack_row(
        classify(pack_row(docs, text=F.col("text")), knn_model).filter("predicted = 1")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Full texts are matched at 80% similarity of their five-word shingles. Texts that are null or
    have no words match nothing and are kept. Duplicate rows are kept once, and a null id is kept
    only if its cluster has no other id.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified documents. All others, including null and empty ones,
    are unchanged. A duplicate row counts as a second occurrence, regardless of ids.
    """
    packed_df = pack_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    packed_df = packed_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    deduped_df = remove_repeats(packed_df, MIN_DUPLICATE_BYTES, whole_characters=True)
    is_unchanged = F.size("spans") == 0
    remaining_text = F.col("kept").cast("string")
    updates = {"text": F.when(F.isnotnull("text"), remaining_text)}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length(remaining_text)
        )
    return unpack_row(
        deduped_df.filter(is_unchanged | remaining_text.rlike(r"\S")), **updates
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 5, 2, 1, using the input word count as the budget.

    Rows are sampled up to three times and never truncated. The null source sorts last, null or
    empty texts have zero words, and duplicate rows count separately. The result is deterministic.
    """
    return mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), max_repeats=3)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text and return doc_id, source, ids, n_tokens and a round-trip check.

    Every row is encoded in full, including duplicates. Null or empty texts produce no token ids.
    """
    encoded_df = tokenize(docs, load_multilingual_codec(spark), decode=True)
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded_df.select(
        "doc_id", "source", "ids", "n_tokens", round_trips.alias("round_trips")
    )


STAGES = [
    ("quality_classifier", keep_quality),
    ("near_dedup", keep_one_per_group),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = Tables(spark, sf_dir)["documents"]
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_folder(spark, "pipeline") as folder:
        for stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), folder)
        return materialize(final_stage(spark, docs, sf_dir))
