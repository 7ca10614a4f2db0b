"""ZIP and county inference for addresses without a known ZIP.

Each address yields several *match keys*, such as its city or its city and street. Valid addresses
vote for their ZIP under each of their keys, and an invalid address takes the most frequent ZIP of
its highest-priority key. Matching is an equi-join on these keys, with no pairwise comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.common.joins import attach, broadcast_if_small
from gridtally.functions.codes import normalised_address
from gridtally.functions.values import share_of
from gridtally.operators.customers import CALIFORNIA, State, with_zip

# Ordered from highest to lowest priority.
METHODS = ("written_zip", "mistyped_zip", "same_site", "same_street", "same_city")
_ZIP_DIGITS = 5


def repair_addresses(
    customers: DataFrame, zip_areas: DataFrame, state: State = CALIFORNIA
) -> DataFrame:
    """Infer the most likely ZIP and county for each account and address without a known ZIP.

    ``method`` names the matching rule: a known ZIP that is present but obscured by lower case or
    trailing text, one of the city's ZIPs that differs by a single digit, or the most frequent ZIP
    for that site, street or city. ``support`` counts the valid addresses with the match key and
    ``confidence`` is the fraction of them that agree, if there are any. Unmatched and out-of-state
    addresses get a null ZIP and county, with the method "no_evidence" or "out_of_state".
    """
    zip_lookup = (
        zip_areas.filter("zip is not null")
        .groupBy("zip")
        .agg(_most_common_county().alias("county"))
    )
    addresses = with_zip(
        customers.select("account_id", "service_address").distinct(), state
    )
    valid = addresses.join(broadcast_if_small(zip_lookup), "zip", "left_semi")
    invalid = _parse_addresses(
        addresses.join(broadcast_if_small(zip_lookup), "zip", "left_anti"), state
    )

    sites = (
        _parse_addresses(valid, state).drop("account_id", "service_address").distinct()
    )
    # Add every ZIP in the lookup as a candidate with zero votes.
    lookup_candidates = zip_lookup.select(
        "zip", F.lit(0), _match_key("written_zip", F.col("zip"))
    )
    votes = sites.select(
        "zip", F.lit(1).alias("vote"), F.explode(_match_keys()).alias("clue")
    )
    top_zips = (
        votes.union(lookup_candidates)
        .groupBy("clue", "zip")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("clue")
        .agg(
            F.max(F.struct("votes", "zip")).alias("winner"),
            F.sum("votes").alias("support"),
        )
    )

    sort_key = F.struct(
        (-F.col("clue.rank")).alias("priority"), "winner.votes", "winner.zip", "support"
    )
    best_matches = (
        attach(
            invalid.withColumn("clue", F.explode_outer(_match_keys())),
            top_zips,
            "clue",
            "left",
        )
        .groupBy("account_id", "service_address", "elsewhere")
        .agg(F.max(F.when(F.col("winner").isNotNull(), sort_key)).alias("best"))
    )
    unmatched_reason = F.when(F.col("elsewhere"), "out_of_state").otherwise(
        "no_evidence"
    )
    method = F.coalesce(
        F.get(F.lit(list(METHODS)), -F.col("best.priority")), unmatched_reason
    )
    return best_matches.join(
        broadcast_if_small(zip_lookup), F.col("best.zip") == F.col("zip"), "left"
    ).select(
        "account_id",
        "service_address",
        F.col("zip").alias("inferred_zip"),
        F.col("county").alias("inferred_county"),
        method.alias("method"),
        "best.support",
        share_of("best.votes", "best.support").alias("confidence"),
    )


def _most_common_county() -> Column:
    """Return a ZIP's most frequent county, using all-uppercase spellings only as a fallback."""
    county = F.col("county")
    return F.coalesce(
        F.mode(F.when(county != F.upper(county), county), True), F.min(county)
    )


def _parse_addresses(addresses: DataFrame, state: State) -> DataFrame:
    """Parse ``12 MAIN ST UNIT 3, TOWN CA 90001`` into house, street, city and written_zip."""
    locality_pattern = r",\s*([^,]+?) ([A-Z]{2}) ?(\d{5}\b|(?=\W*\z))[^,]*\z"
    street_pattern = r"(\d+) ([^,;\d][^,;]*?)(?: (?:UNIT|APT|STE|#)\b[^,]*)?,[^,]*\z"

    def extract_group(pattern: str, group: int) -> Column:
        return F.nullif(F.regexp_extract("text", pattern, group), F.lit(""))

    parsed_columns = {
        "house": extract_group(street_pattern, 1),
        "street": extract_group(street_pattern, 2),
        "city": extract_group(locality_pattern, 1),
        "written_zip": extract_group(locality_pattern, 3),
        "elsewhere": F.coalesce(
            extract_group(locality_pattern, 2) != state.code, F.lit(False)
        ),
    }
    normalised = addresses.withColumn("text", normalised_address("service_address"))
    return normalised.withColumns(parsed_columns).drop("text")


def _match_key(method: str, *parts: Column) -> Column:
    return F.struct(
        F.lit(METHODS.index(method)).alias("rank"), F.array(*parts).alias("parts")
    )


def _match_keys() -> Column:
    """Return the match keys of an in-state address, omitting keys with a null component."""
    house, street, city, written_zip = map(
        F.col, ("house", "street", "city", "written_zip")
    )
    masked_zips = (
        F.overlay(written_zip, F.lit("?"), position)
        for position in range(1, _ZIP_DIGITS + 1)
    )
    keys = F.array(
        _match_key("written_zip", written_zip),
        *(_match_key("mistyped_zip", city, masked_zip) for masked_zip in masked_zips),
        _match_key("same_site", city, street, house),
        _match_key("same_street", city, street),
        _match_key("same_city", city),
    )
    return F.filter(
        keys, lambda key: F.forall(key.parts, F.isnotnull) & ~F.col("elsewhere")
    )
