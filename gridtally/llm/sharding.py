"""Weighted rendezvous hashing of records into shards, using only Spark SQL expressions.

Each shard is scored against a record's key, and the highest score wins. A score depends only on the
key and on that shard's index and weight. Adding a shard therefore moves records only into it, and
changing or zeroing one weight moves records only into or out of that shard. The scoring function is
from Schindelhauer and Schomaker, "Weighted distributed hash tables" (2005).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.common.joins import broadcast_if_small
from gridtally.common.ranking import with_running_totals
from gridtally.common.scratch import materialize
from gridtally.llm.columns import pack_row, unpack_row

# Each shard is ranked in 2 ** _BAND_BITS hash buckets, so no task sorts a whole shard.
_BAND_BITS = 10


def shard_for_key(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the key's shard as an index into ``weights``, chosen in proportion to its weight.

    Keys are hashed as strings, so widening a key's type does not change its shard. Null is hashed
    like any other key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite, not negative, and not all zero")

    def score_shard(weight: Column, shard: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), key.cast("string"), shard), 12
        )
        uniform = (hash_bits + 0.5) / float(1 << 52)
        return F.struct((weight / -F.log(uniform)).alias("draw"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    ties: Sequence[str] = (),
    seed: int = 0,
    hot_key_threshold: int = 10_000,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based pseudorandom position within its shard.

    All rows are preserved. Rows with the same key, including null, share a shard and get distinct
    slots. The tie-breaker columns ``ties`` spread them across the shard; remaining ties are ordered
    arbitrarily. When more than ``hot_key_threshold`` rows share a key and tie-breakers, they are
    salted into buckets of about that size to avoid task skew. ``df`` is scanned several times.
    """
    sharded = pack_row(
        df,
        shard=shard_for_key(F.col(key), weights, seed),
        lot=F.xxhash64(F.lit(seed), key, *ties),
    )
    bucket = F.struct(F.shiftright("lot", 64 - _BAND_BITS).alias("lots"), "piece")
    ranked = with_running_totals(
        _salt_hot_keys(sharded, hot_key_threshold), ["shard"], bucket, ["lot"], F.lit(1)
    )
    return unpack_row(ranked, shard=F.col("shard"), slot=F.col("position") - 1)


def find_reassigned_rows(
    df: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows that move under the new weights, with ``old_shard`` and ``new_shard``."""
    shard_columns = {
        "old_shard": shard_for_key(F.col(key), old_weights, seed),
        "new_shard": shard_for_key(F.col(key), new_weights, seed),
    }
    return df.withColumns(shard_columns).filter("old_shard != new_shard")


def write_shards(sharded: DataFrame, folder: str, rows_per_file: int = 100_000) -> None:
    """Write the result of ``assign_shards`` to a new folder, as ``shard=S/part=P`` in slot order.

    Part P starts at slot ``P * rows_per_file``, so a large shard is written by many tasks.
    """
    (
        sharded.withColumn("part", F.floor(F.col("slot") / rows_per_file))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part")
        .parquet(folder)
    )


def _salt_hot_keys(df: DataFrame, hot_key_threshold: int) -> DataFrame:
    """Add the salt column ``piece``, which splits hot ``lot`` values and is zero for other rows."""
    num_salts = F.ceil(F.count("*") / hot_key_threshold).alias("pieces")
    hot_keys = broadcast_if_small(
        materialize(df.groupBy("lot").agg(num_salts).filter("pieces > 1"))
    )
    # The salt depends on physical row position, so materialize it to keep it stable across retries.
    salt = 1 + F.pmod(F.xxhash64(F.monotonically_increasing_id()), "pieces")
    salted = materialize(
        df.join(hot_keys, "lot").select(*df.columns, salt.alias("piece"))
    )
    return (
        df.join(hot_keys, "lot", "left_anti")
        .withColumn("piece", F.lit(0))
        .unionByName(salted)
    )
