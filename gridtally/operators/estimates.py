"""Estimate readings from the same time of day on comparable earlier days.

Readings are always packed into blocks before joining, so an account id shared by many meters
does not skew the join. The same blocks are reused for gap detection, so the readings are
scanned and parsed only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.common.joins import enable_exchange_reuse
from gridtally.functions.times import DAY, add_seconds, second_of_day, seconds_between
from gridtally.functions.values import share_of
from gridtally.operators.blocks import pack, unpack, join_slot_values
from gridtally.operators.gaps import STANDARD_RULE, GapRule, detect_gaps, missing_slots
from gridtally.operators.readings import (
    ACCOUNT_KEYS,
    FILE_ACCOUNT_KEYS,
    flag_estimated,
    flag_observed,
    format_readings,
    parse_valid_readings,
    filter_valid_rows,
)

# Days of slots that a cascade processes per batch before moving them out of its working set.
_CASCADE_PERIOD_DAYS = 64

_DONOR_AGGREGATES = {"donor_readings": "count(kwh)", "donor_sum": "sum(kwh)"}


def _donor_mean_and_count() -> tuple[Column, Column]:
    n_donors = F.sum("donor_readings")
    return share_of(F.sum("donor_sum"), n_donors).alias("kwh"), n_donors.alias(
        "n_donors"
    )


def _build_observed_blocks(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    return enable_exchange_reuse(
        pack(readings, keys, copies="count(*)", **_DONOR_AGGREGATES)
    )


def aggregate_observed_readings(
    readings: DataFrame, keys: Sequence[str] = FILE_ACCOUNT_KEYS
) -> DataFrame:
    """Aggregate readings by keys and ts into a row count (copies) and the count and sum of kwh.

    This adds no extra scan if the query plan also looks up donors in the same readings.
    """
    return unpack(_build_observed_blocks(readings, keys)).filter("copies > 0")


def expand_donors(slots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode each slot by distinct donor day, adding day_class, donor_rank and donor_ts."""
    with_calendar = slots.join(
        F.broadcast(calendar), F.to_date("ts") == F.col("calendar_date")
    )
    return (
        with_calendar.withColumn("donor_day", F.explode(F.array_distinct("donor_days")))
        .withColumn(
            "donor_rank", F.array_position("donor_days", F.col("donor_day")).cast("int")
        )
        .withColumn(
            "donor_ts",
            add_seconds("ts", F.datediff("donor_day", "calendar_date") * DAY),
        )
        .drop("calendar_date", "donor_days", "donor_day")
    )


def lookup_donors(
    slots: DataFrame,
    readings: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str] = FILE_ACCOUNT_KEYS,
    share_scan: bool = True,
) -> DataFrame:
    """Apply ``expand_donors`` and join the donor_readings and donor_sum observed at each donor_ts.

    If the query plan does not use ``aggregate_observed_readings``, disable ``share_scan`` to save
    a shuffle.
    """
    if share_scan:
        observed = _build_observed_blocks(readings, keys).drop("copies")
    else:
        observed = pack(readings, keys, **_DONOR_AGGREGATES)
    donors = join_slot_values(
        expand_donors(slots, calendar), "donor_ts", observed, keys
    )
    return donors.fillna({"donor_readings": 0})


def estimate_at(
    slots: DataFrame,
    readings: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str] = FILE_ACCOUNT_KEYS,
    share_scan: bool = True,
) -> DataFrame:
    """Add day_class, kwh and n_donors to distinct slots.

    kwh is the unweighted mean of all donor readings, including duplicates, or null if none exist.
    """
    donors = lookup_donors(slots, readings, calendar, keys, share_scan)
    return donors.groupBy(*slots.columns, "day_class").agg(*_donor_mean_and_count())


def find_missing_slots(
    readings: DataFrame,
    keys: Sequence[str] = FILE_ACCOUNT_KEYS,
    rule: GapRule = STANDARD_RULE,
) -> DataFrame:
    """Return the keys and ts of every missing reading."""
    return missing_slots(detect_gaps(readings, keys, rule), rule).select(*keys, "ts")


def estimate_missing(
    readings: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str] = FILE_ACCOUNT_KEYS,
    rule: GapRule = STANDARD_RULE,
    share_scan: bool = True,
) -> DataFrame:
    """Estimate every missing reading. Only observed readings act as donors.

    If ts is a stored column, scanning it twice is cheaper than the shuffle ``share_scan`` requires.
    """
    slots = find_missing_slots(
        aggregate_observed_readings(readings, keys) if share_scan else readings,
        keys,
        rule,
    )
    return estimate_at(slots, readings, calendar, keys, share_scan)


def build_estimate_lineage(
    readings: DataFrame, calendar: DataFrame, keys: Sequence[str] = FILE_ACCOUNT_KEYS
) -> DataFrame:
    """Return the count and mean of donor readings for each missing reading and donor day."""
    slots = find_missing_slots(aggregate_observed_readings(readings, keys), keys)
    donors = lookup_donors(slots, readings, calendar, keys)
    donor_kwh = share_of("donor_sum", "donor_readings").alias("donor_kwh")
    return donors.select(
        *keys, "ts", "donor_rank", "donor_ts", "donor_readings", donor_kwh
    )


def estimate_blanks(
    readings: DataFrame, calendar: DataFrame, keys: Sequence[str] = FILE_ACCOUNT_KEYS
) -> DataFrame:
    """Estimate timestamps whose delivered rows all have null kwh; blank_rows counts those rows.

    Each timestamp is looked up along with its donors, so one join also checks it for non-null kwh.
    """
    null_readings = readings.filter("kwh is null")
    blanks = null_readings.groupBy(*keys, "ts").agg(F.count("*").alias("blank_rows"))
    calendar_with_same_day = calendar.withColumn(
        "donor_days", F.array_append("donor_days", F.col("calendar_date"))
    )
    non_null_count = F.sum(
        F.when(F.col("donor_ts") == F.col("ts"), F.col("donor_readings"))
    )
    return (
        lookup_donors(blanks, readings, calendar_with_same_day, keys)
        .groupBy(blanks.columns)
        .agg(*_donor_mean_and_count(), non_null_count.alias("own_numbers"))
        .filter("own_numbers = 0")
        .drop("own_numbers")
    )


def fill_gaps(
    readings: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str] = FILE_ACCOUNT_KEYS,
    rule: GapRule = STANDARD_RULE,
    fallback_kwh: float | None = None,
) -> DataFrame:
    """Union the readings with an estimate for each missing one, distinguished by status."""
    estimated = flag_estimated(
        estimate_missing(readings, calendar, keys, rule), keys, fallback_kwh
    )
    return flag_observed(readings).select(estimated.columns).unionByName(estimated)


def fill_gaps_aggregated(readings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Like ``fill_gaps``, but scan once and sum the kwh of a timestamp's ``copies`` into one row."""
    observed = flag_observed(aggregate_observed_readings(readings)).withColumnRenamed(
        "donor_sum", "kwh"
    )
    estimated = flag_estimated(estimate_missing(readings, calendar)).withColumn(
        "copies", F.lit(1)
    )
    columns = [*FILE_ACCOUNT_KEYS, "ts", "kwh", "status", "copies"]
    return observed.select(columns).union(estimated.select(columns))


def estimate_raw_gaps(
    raw: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str] = FILE_ACCOUNT_KEYS,
    rule: GapRule = STANDARD_RULE,
    fallback_kwh: float | None = None,
) -> DataFrame:
    """Return flagged estimates for the gaps in raw rows, as strings in the meter file format."""
    needs_parsing = "ts" not in raw.columns
    estimates = estimate_missing(
        parse_valid_readings(raw), calendar, keys, rule, needs_parsing
    )
    formatted = format_readings(flag_estimated(estimates, keys, fallback_kwh))
    return formatted.select([F.col(name).cast("string") for name in formatted.columns])


def fill_raw_gaps(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Like ``fill_gaps``, but with string input and output; observed fields keep their formatting."""
    estimated = estimate_raw_gaps(raw, calendar)
    return (
        flag_observed(filter_valid_rows(raw))
        .select(estimated.columns)
        .unionByName(estimated)
    )


def diff_estimates(
    old: DataFrame, new: DataFrame, keys: Sequence[str] = FILE_ACCOUNT_KEYS
) -> DataFrame:
    """Return the estimates that were withdrawn, added, or revised (their donor count changed)."""
    join_keys = [*keys, "ts"]

    def prefix_value_cols(estimates: DataFrame, prefix: str) -> DataFrame:
        value_cols = F.col("kwh").alias(f"{prefix}_kwh"), F.col("n_donors").alias(
            f"{prefix}_donors"
        )
        return estimates.select(*join_keys, *value_cols)

    change_kind = (
        F.when(F.col("new_donors").isNull(), "withdrawn")
        .when(F.col("old_donors").isNull(), "added")
        .otherwise("revised")
    )
    return (
        prefix_value_cols(old, "old")
        .join(prefix_value_cols(new, "new"), join_keys, "full")
        .filter(~F.col("old_donors").eqNullSafe(F.col("new_donors")))
        .select(
            *join_keys,
            change_kind.alias("change_kind"),
            "old_kwh",
            "old_donors",
            "new_kwh",
            "new_donors",
        )
    )


def find_redundant_estimates(estimates: DataFrame, readings: DataFrame) -> DataFrame:
    """Return estimates whose account and timestamp have a non-null kwh in another file.

    Files are curated independently, so a resent reading does not withdraw its estimate, and monthly
    usage counts both. observed_kwh is the mean of the observed_readings.
    """
    aggregates = {"observed_readings": "sum(donor_readings)", "total": "sum(donor_sum)"}
    observed = pack(aggregate_observed_readings(readings), ACCOUNT_KEYS, **aggregates)
    with_observed = join_slot_values(estimates, "ts", observed, ACCOUNT_KEYS)
    observed_kwh = share_of("total", "observed_readings").alias("observed_kwh")
    return with_observed.filter("observed_readings > 0").select(
        *FILE_ACCOUNT_KEYS,
        "ts",
        F.col("kwh").alias("estimated_kwh"),
        "observed_readings",
        observed_kwh,
    )


def interpolate_gaps(
    readings: DataFrame,
    max_seconds: int = 7200,
    keys: Sequence[str] = FILE_ACCOUNT_KEYS,
) -> DataFrame:
    """Fill short gaps by linear interpolation between the mean kwh at their endpoints.

    This needs no donor days. kwh is null if either endpoint has no kwh value.
    """
    rule = GapRule(max_seconds=max_seconds)
    gaps = detect_gaps(readings, keys, rule)
    endpoints = gaps.withColumn("ts", F.explode(F.array("gap_start", "gap_end")))

    def get_endpoint_kwh(endpoint_col: str) -> Column:
        return F.max(F.when(F.col("ts") == F.col(endpoint_col), F.col("level")))

    gaps_with_kwh = (
        join_slot_values(endpoints, "ts", pack(readings, keys, level="avg(kwh)"), keys)
        .groupBy(gaps.columns)
        .agg(
            get_endpoint_kwh("gap_start").alias("before"),
            get_endpoint_kwh("gap_end").alias("after"),
        )
    )
    weighted_delta = (F.col("after") - F.col("before")) * seconds_between(
        "gap_start", "ts"
    )
    kwh = F.col("before") + weighted_delta / F.col("gap_seconds")
    return missing_slots(gaps_with_kwh, rule).select(*keys, "ts", kwh.alias("kwh"))


def cascade_estimates(
    estimates: DataFrame, calendar: DataFrame, keys: Sequence[str] = FILE_ACCOUNT_KEYS
) -> DataFrame:
    """Fill slots that have no observed donor from the estimates on their donor days.

    fill_round is 0 for an estimate based on observed readings. An empty slot gets the mean kwh of
    its donor slots with the lowest fill_round, and that fill_round plus one. Both stay null
    if no chain of donors leads back to a reading.

    Donors always precede their slot and share its time of day. One pass in date order per series
    and time of day therefore fills outages of any length in a single shuffle, and each chain
    has at most one slot per calendar day. The pass is batched by period and carries forward only
    slots in the donor lookback window, so the cost per slot does not grow with outage length.
    """
    donor_calendar = F.broadcast(calendar.select("calendar_date", "donor_days"))
    chain_keys = ["clock", *keys]
    lookback_days = F.col("reach")
    chains = (
        estimates.join(donor_calendar, F.to_date("ts") == F.col("calendar_date"))
        .withColumn("clock", second_of_day("ts"))
        .repartition(*chain_keys)
        .groupBy(
            *chain_keys, F.floor(F.unix_date("calendar_date") / _CASCADE_PERIOD_DAYS)
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("ts", "kwh", "donor_days"))).alias(
                "slots"
            ),
            F.max(F.datediff("calendar_date", F.array_min("donor_days"))).alias(
                "reach"
            ),
        )
        .groupBy(*chain_keys)
        .agg(
            F.sort_array(F.collect_list("slots")).alias("periods"),
            F.max(lookback_days).alias("reach"),
        )
    )

    def resolve_slot(acc: Column, slot: Column) -> Column:
        filled_donors = F.filter(
            F.slice(
                acc, 1, F.datediff(F.to_date(slot.ts), F.array_min(slot.donor_days))
            ),
            lambda d: d.kwh.isNotNull()
            & F.array_contains(slot.donor_days, F.to_date(d.ts)),
        )
        direct_estimate = F.struct(slot.ts, slot.kwh, F.lit(0).alias("fill_round"))
        resolved_slot = F.when(slot.kwh.isNotNull(), direct_estimate).otherwise(
            _fill_from_donors(slot.ts, filled_donors)
        )
        return F.concat(F.array(resolved_slot), acc)

    def resolve_period(acc: Column, slots: Column) -> Column:
        """Resolve a period's slots. ``acc`` holds arrays, latest first; only the first is copied."""
        head, tail = acc[0], F.slice(acc, 2, F.size(acc))
        new_head = F.aggregate(slots, F.slice(head, 1, lookback_days), resolve_slot)
        return F.concat(
            F.array(new_head, F.slice(head, lookback_days + 1, F.size(head))), tail
        )

    empty_array = F.array().cast(
        "array<struct<ts timestamp_ntz, kwh double, fill_round int>>"
    )
    resolved_periods = F.aggregate("periods", F.array(empty_array), resolve_period)
    return chains.select(*keys, F.inline(F.flatten(resolved_periods)))


def _fill_from_donors(ts: Column, donors: Column) -> Column:
    """Build the slot at ``ts`` from the mean of the resolved ``donors`` with the lowest fill_round."""

    def make_accumulator(depth: Column, total: Column, count: Column) -> Column:
        return F.struct(depth.alias("depth"), total.alias("total"), count.alias("n"))

    def merge_donor(acc: Column, donor: Column) -> Column:
        return (
            F.when(donor.fill_round > acc.depth, acc)
            .when(
                donor.fill_round == acc.depth,
                make_accumulator(acc.depth, acc.total + donor.kwh, acc.n + 1),
            )
            .otherwise(make_accumulator(donor.fill_round, donor.kwh, F.lit(1)))
        )

    def finalize_slot(acc: Column) -> Column:
        kwh = share_of(acc.total, acc.n)
        fill_round = acc.depth + 1
        return F.struct(
            ts.alias("ts"), kwh.alias("kwh"), fill_round.alias("fill_round")
        )

    return F.aggregate(
        donors,
        make_accumulator(F.lit(None).cast("int"), F.lit(0.0), F.lit(0)),
        merge_donor,
        finalize_slot,
    )
