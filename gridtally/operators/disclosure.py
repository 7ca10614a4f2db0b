"""Apply disclosure control so published statistics do not reveal any single customer's usage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.common.scratch import materialize

# Grouping columns at the finest grain. Each coarser detail level drops the last column.
_DETAIL_COLUMNS = ("year_month", "county", "major_sector")

SUPPRESSED_LEVEL = 0


def assign_disclosure_groups(
    report: DataFrame, min_accounts: int = 5, max_share: float = 0.5
) -> DataFrame:
    """Assign each account-month with positive usage to the finest group that is safe to publish.

    A group is safe if it has at least ``min_accounts`` accounts and none exceeds ``max_share`` of
    its usage. Unsafe month, county and sector groups (detail_level 3) are rolled up by month and
    county (2), then by month (1) if still unsafe. The remainder gets ``SUPPRESSED_LEVEL`` and must
    not be published. Subtotals are omitted because they could be used to derive an unsafe group.

    An account with multiple report rows is counted under its lowest-sorting county, then sector.
    """
    county_sector = F.struct(
        F.isnull("county"), "county", F.isnull("major_sector"), "major_sector"
    )
    remaining = (
        report.filter(F.round("sum_kwh", 6) > 0)
        .groupBy("account_id", "year_month")
        .agg(F.min(county_sector).alias("place"), F.max("sum_kwh").alias("sum_kwh"))
        .select("year_month", "place.county", "place.major_sector", "sum_kwh")
        .withColumns({"accounts": F.lit(1), "largest": F.col("sum_kwh")})
    )
    dominance = F.round(F.col("largest") / F.col("sum_kwh"), 6)
    is_safe = (F.col("accounts") >= min_accounts) & (dominance <= max_share)
    level_dfs = []
    for level in range(len(_DETAIL_COLUMNS), SUPPRESSED_LEVEL, -1):
        groups = materialize(
            remaining.groupBy(*_DETAIL_COLUMNS[:level]).agg(
                F.sum("accounts").alias("accounts"),
                F.sum("sum_kwh").alias("sum_kwh"),
                F.max("largest").alias("largest"),
            )
        )
        level_dfs.append(
            groups.filter(is_safe).withColumn("detail_level", F.lit(level))
        )
        remaining = groups.filter(~is_safe)
    level_dfs.append(remaining.withColumn("detail_level", F.lit(SUPPRESSED_LEVEL)))
    all_groups = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), level_dfs
    )
    return all_groups.select("detail_level", *_DETAIL_COLUMNS, "accounts", "sum_kwh")
