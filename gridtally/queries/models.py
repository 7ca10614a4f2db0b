"""Queries that fit a model to the data and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.common.scratch import materialize, create_scratch_folder
from gridtally.models import donor_weights
from gridtally.models.addresses import repair_addresses
from gridtally.models.anomalies import score_days
from gridtally.models.forecasts import forecast_days, forecast_filings
from gridtally.models.gap_model import evaluate_on_holdout, impute_with_model
from gridtally.models.load_shapes import segment_accounts
from gridtally.models.raking import rake
from gridtally.models.sectors import classify_sectors
from gridtally.operators.customers import get_account_sectors
from gridtally.operators.estimates import find_missing_slots
from gridtally.operators.reconciliation import compute_variance
from gridtally.sources.stored import StoredTable
from gridtally.sources.tables import Tables


def learn_donor_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit weights for the three donor days as an alternative to equal weighting."""
    tables = Tables(spark, folder)
    return donor_weights.learn_donor_weights(tables.readings, tables.calendar)


def learned_gap_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the gap model to the three-day baseline, holding out 10:00-14:00 every fifth day."""
    tables = Tables(spark, folder)
    is_holdout = (F.dayofmonth("ts") % 5 == 0) & F.hour("ts").between(10, 13)
    return evaluate_on_holdout(tables.readings, tables.calendar, is_holdout)


def learned_missing_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Impute all missing readings with the gap model, including those with no donors."""
    tables = Tables(spark, folder)
    slots = materialize(find_missing_slots(tables.readings))
    return impute_with_model(slots, tables.readings, tables.calendar)


def cluster_load_shapes(
    spark: SparkSession, folder: str, clusters: int = 5, target: str | None = None
) -> DataFrame:
    """Cluster accounts by average daily load shape and write the centroids to ``target``."""
    segments = segment_accounts(Tables(spark, folder).readings, clusters)
    schema = "cluster_id int, accounts bigint, mean_shape array<double>"
    centroid_table = StoredTable(
        spark, target or create_scratch_folder(spark, "shapes"), schema
    )
    centroid_table.overwrite(segments.centres)
    return segments.accounts


def classify_account_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each account's sector from its readings, holding out IDs ending in 0 or 1."""
    tables = Tables(spark, folder)
    sectors = get_account_sectors(tables.customers, tables["industry_codes"])
    is_holdout = F.col("account_id").rlike(r"[01]\z")
    return classify_sectors(tables.readings, sectors, tables.calendar, is_holdout)


def forecast_daily_usage(
    spark: SparkSession, folder: str, cut_off: date = date(2024, 2, 12)
) -> DataFrame:
    """Forecast day-ahead usage per account, alongside a naive previous-day baseline."""
    tables = Tables(spark, folder)
    return forecast_days(tables.readings, tables.calendar, cut_off)


def forecast_filed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next monthly total per industry and county from trend and yearly seasonality."""
    return forecast_filings(Tables(spark, folder).filings)


def rake_usage_to_filings(
    spark: SparkSession, folder: str, passes: int = 20
) -> DataFrame:
    """Scale metered usage toward filed industry and county totals.

    Uses raking (iterative proportional fitting).
    """
    tables = Tables(spark, folder)
    return rake(compute_variance(tables.usage_report, tables.filing_totals), passes)


def detect_abnormal_days(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each account's days by anomaly score to help identify faults."""
    tables = Tables(spark, folder)
    return score_days(tables.readings, tables.calendar)


def repair_service_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the likely ZIP and county for customers whose address has no known ZIP."""
    tables = Tables(spark, folder)
    return repair_addresses(tables.customers, tables["zip_areas"])
