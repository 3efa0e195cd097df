"""Estimates and models for sizing extraction, polling and retention."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import publishing
from tidemark.queries.common import create_store, read
from tidemark.reports import estimates, forecast, profiles
from tidemark.sources.tables import ENTITIES, JOURNAL, SNAPSHOTS, VERSION_LOG

SCREENED_KEYS = [
    ["site_no"],
    ["sku"],
    ["barcode"],
    ["counted_at"],
    ["site_no", "sku"],
    ["sku", "counted_at"],
]
FORECAST_DAY = date(2024, 5, 7)
TRAINING_END = datetime(2024, 5, 4)


def approx_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and cumulative counts of changed keys per source from stored sketches."""
    sketches = publishing.update_key_sketches(
        create_store(spark, folder, ENTITIES, JOURNAL)
    )
    return estimates.cumulative_changed_keys(sketches)


def approx_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Screen each snapshot's columns for candidate keys using a cheap, approximate profile."""
    return estimates.approx_profile_keys(
        SNAPSHOTS.read(spark, folder), SCREENED_KEYS, by=["snapshot_no"]
    )


def approx_landing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate commit-to-landing latency percentiles per source to help choose a polling margin."""
    return estimates.landing_delay(*read(spark, folder, JOURNAL, ENTITIES))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys that account for more than 0.1% of all journal rows."""
    return estimates.find_heavy_keys(JOURNAL.read(spark, folder))


APPROX_HOT_KEYS_SQL = """
SELECT entity_id, row_key, count(*) AS estimated_rows FROM change_journal WHERE row_key IS NOT NULL
GROUP BY ALL HAVING 1000 * count(*) > (SELECT count(row_key) FROM change_journal)"""


def fit_run_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Regress duration on change count for early runs; flag later runs far slower than predicted."""
    store = create_store(spark, folder, VERSION_LOG)
    publishing.train_duration_model(store, TRAINING_END)
    return publishing.score_runs(store, TRAINING_END)


FIT_RUN_DURATION_SQL = f"""
WITH points AS (
    SELECT *, ln(1.0 + change_count) AS x, ln(1.0 + duration_s) AS y FROM version_log
    WHERE change_count >= 0 AND duration_s >= 0),
line AS (
    SELECT if(min(x) = max(x), 0, covar_pop(x, y) / var_pop(x)) AS b, avg(y) - b * avg(x) AS a
    FROM points WHERE started < '{TRAINING_END}' HAVING count(*) > 0)
SELECT run_id, entity_id, duration_s, exp(a + b * x) - 1 AS predicted_s,
    1.0 + duration_s > 5 * (1 + predicted_s) AS slow
FROM points, line WHERE started >= '{TRAINING_END}'"""


def cluster_activity_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster tables into three groups by their time-of-day change activity."""
    return profiles.cluster_profiles(
        profiles.activity_profiles(JOURNAL.read(spark, folder))
    )


def forecast_change_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each table's change volume for the next day."""
    return forecast.forecast_changes(
        *read(spark, folder, JOURNAL, ENTITIES), FORECAST_DAY
    )
