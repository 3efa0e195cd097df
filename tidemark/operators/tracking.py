"""Extraction eligibility, watermarks and pending changes for each entity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.errors import Problem
from tidemark.functions.names import (
    LOCATION_JOIN_KEYS,
    TABLE_NAME_JOIN_KEYS,
    with_location_keys,
    with_table_name_keys,
)
from tidemark.operators.changes import KEY_COLUMNS, net_changes, filter_valid_changes
from tidemark.operators.quarantine import first_failed_rule
from tidemark.operators.skew import join_lookup

# Validation rules an entity must pass to be extracted, in evaluation order.
EXTRACTION_CHECKS = {
    Problem.NO_AUTHORITY: "server_key IS NOT NULL",
    Problem.INACTIVE: "active",
    Problem.NO_KEY: "has_key",
    Problem.UNTRACKED: "tracked",
    Problem.STALE: "mark >= min_valid_version",
}


def filter_by_ids(
    df: DataFrame, column: str, ids: Sequence[int] | DataFrame | None
) -> DataFrame:
    """Keep the rows whose ``column`` value is in ``ids``, or all rows if ``ids`` is ``None``.

    ``ids`` can be a sequence or a DataFrame with a column of the same name.
    """
    if isinstance(ids, DataFrame):
        return join_lookup(df, ids.select(column).distinct(), column, "left_semi")
    return df if ids is None else df.filter(F.col(column).isin(list(ids)))


def get_watermarks(version_log: DataFrame) -> DataFrame:
    """Return the highest logged version of each entity with runs, or null if all were empty."""
    return version_log.groupBy("entity_id").agg(F.max("version").alias("mark"))


def with_watermarks(df: DataFrame, version_log: DataFrame) -> DataFrame:
    """Add ``mark``, the watermark that the entity's next extraction starts from (initially 0)."""
    return join_lookup(df, get_watermarks(version_log), "entity_id", "left").fillna(
        0, "mark"
    )


def filter_pending(journal: DataFrame, version_log: DataFrame) -> DataFrame:
    """Return the valid journal rows above their entity's watermark."""
    return with_watermarks(filter_valid_changes(journal), version_log).filter(
        "version > mark"
    )


def with_authority(
    df: DataFrame, entities: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Add the entity's ``authority_id``, dropping rows with no match in ``entities``."""
    authority_lookup = entities.select("entity_id", "authority_id")
    return join_lookup(df, authority_lookup, "entity_id", skewed_like=skewed_like)


def logged_items(
    item_log: DataFrame, version_log: DataFrame, *run_columns: str
) -> DataFrame:
    """Inner join items to their runs, adding ``entity_id`` and ``run_columns``."""
    return join_lookup(
        item_log, version_log.select("run_id", "entity_id", *run_columns), "run_id"
    )


def high_water_marks(
    entities: DataFrame, authorities: DataFrame, version_log: DataFrame
) -> DataFrame:
    """Return each entity's source location and watermark, excluding those without an authority."""
    locations = authorities.select("authority_id", "server_name", "database_name")
    return with_watermarks(
        join_lookup(entities, locations, "authority_id"), version_log
    ).select("entity_id", "server_name", "database_name", "schema_name", "name", "mark")


def with_source_location(
    entities: DataFrame, authorities: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``LOCATION_JOIN_KEYS`` and ``TABLE_NAME_JOIN_KEYS`` to entities for the catalog join."""
    locations = with_location_keys(authorities).select(
        "authority_id", *LOCATION_JOIN_KEYS
    )
    # Deduplicating on the id tells the optimizer that the join cannot multiply rows.
    locations = locations.dropDuplicates(["authority_id"])
    return join_lookup(with_table_name_keys(entities), locations, "authority_id", how)


def with_catalog_join_keys(catalog: DataFrame) -> DataFrame:
    """Add the ``LOCATION_JOIN_KEYS`` and ``TABLE_NAME_JOIN_KEYS`` columns to catalog rows."""
    return with_table_name_keys(with_location_keys(catalog))


def tracked_entities(
    entities: DataFrame, authorities: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the active entities whose source table currently has change tracking enabled."""
    active_entities = with_source_location(entities.filter("active"), authorities)
    return join_lookup(
        active_entities,
        _tracked_tables(catalog),
        LOCATION_JOIN_KEYS + TABLE_NAME_JOIN_KEYS,
        "left_semi",
    )


def filter_tracked(
    journal: DataFrame, entities: DataFrame, authorities: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Filter the journal to active, tracked entities and add ``authority_id``."""
    return with_authority(journal, tracked_entities(entities, authorities, catalog))


def check_entities(
    entities: DataFrame,
    authorities: DataFrame,
    entity_keys: DataFrame,
    catalog: DataFrame,
    version_log: DataFrame,
) -> DataFrame:
    """Return each entity's ``mark`` and the ``error_number`` of its first failed check, if any."""
    key_flags = entity_keys.groupBy("entity_id").agg(F.lit(True).alias("has_key"))
    enriched_df = with_watermarks(entities, version_log).join(
        key_flags, "entity_id", "left"
    )
    enriched_df = with_source_location(enriched_df, authorities, "left")
    enriched_df = join_lookup(
        enriched_df,
        _tracked_tables(catalog),
        LOCATION_JOIN_KEYS + TABLE_NAME_JOIN_KEYS,
        "left",
    )
    error_number = first_failed_rule(EXTRACTION_CHECKS).alias("error_number")
    return enriched_df.select("entity_id", "authority_id", "mark", error_number)


def rejection_reason() -> Column:
    """Map the ``error_number`` of a failed check to a label, such as ``inactive`` or ``stale``."""
    cases = (
        f"WHEN {check.number} THEN '{check.name.lower()}'"
        for check in EXTRACTION_CHECKS
    )
    return F.expr(f"CASE error_number {' '.join(cases)} END")


def extract_authority(journal: DataFrame, checked_df: DataFrame) -> DataFrame:
    """Return the net changes above the watermark of each entity that passed ``check_entities``."""
    eligible_df = checked_df.filter("error_number IS NULL").select(
        "entity_id", "authority_id", "mark"
    )
    pending_df = join_lookup(
        filter_valid_changes(journal), eligible_df, "entity_id"
    ).filter("version > mark")
    return net_changes(pending_df, [*KEY_COLUMNS, "authority_id"])


def _tracked_tables(catalog: DataFrame) -> DataFrame:
    tracked_df = with_catalog_join_keys(catalog.filter("tracked"))
    return tracked_df.groupBy(*LOCATION_JOIN_KEYS, *TABLE_NAME_JOIN_KEYS).agg(
        F.lit(True).alias("tracked")
    )
