"""Validation of registry requests and the resulting updates to the registry tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import Problem
from tidemark.functions.names import (
    LOCATION_JOIN_KEYS,
    TABLE_NAME_JOIN_KEYS,
    fold,
    with_location_keys,
)
from tidemark.operators.merge import (
    find_missing_keys,
    replace_children,
    upsert_rows,
    union_with_added_flag,
)
from tidemark.operators.numbering import assign_ids
from tidemark.operators.quarantine import first_failed_rule
from tidemark.operators.skew import join_lookup
from tidemark.operators.tracking import with_catalog_join_keys, with_source_location
from tidemark.sources.scratch import materialize

LOCAL_SERVER = "."

# Columns updated on an existing authority. Its retention and active flag are set only on insert.
CONNECTION_COLUMNS = ["server_name", "database_name", "endpoint", "broker"]

REQUEST_RULES = {
    Problem.UNKNOWN_SERVER: f"""server_key IS NULL OR database_key IS NULL
        OR server_key = '{LOCAL_SERVER}' OR server_exists""",
    Problem.LOCATION_TAKEN: """name_key IS NULL OR lowest_owner IS NULL
        OR (lowest_owner = name_key AND highest_owner = name_key)""",
    Problem.INVALID_LOCATION: "name_key IS NOT NULL AND database_exists",
}


def validate_requests(
    requests: DataFrame, authorities: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Deduplicate and validate requests, adding an ``error_number`` that is null if accepted.

    A database is owned by the names it is registered under or, if unregistered, by the name in its
    earliest request.
    """
    keyed_requests = with_location_keys(requests.distinct()).withColumn(
        "name_key", fold("name")
    )
    databases = with_location_keys(catalog).select(
        *LOCATION_JOIN_KEYS, F.lit(True).alias("database_exists")
    )
    named_requests = keyed_requests.filter("name IS NOT NULL").select(
        *LOCATION_JOIN_KEYS, "name_key", "request_id"
    )
    registered_owners = with_location_keys(authorities).select(
        *LOCATION_JOIN_KEYS, fold("name").alias("owner")
    )
    first_requester = F.min_by("name_key", "request_id")
    locations = (
        databases.unionByName(named_requests, allowMissingColumns=True)
        .unionByName(registered_owners, allowMissingColumns=True)
        .groupBy(*LOCATION_JOIN_KEYS)
        .agg(
            F.bool_or("database_exists").alias("database_exists"),
            F.coalesce(F.min("owner"), first_requester).alias("lowest_owner"),
            F.coalesce(F.max("owner"), first_requester).alias("highest_owner"),
        )
    )
    servers = databases.groupBy("server_key").agg(F.lit(True).alias("server_exists"))
    enriched = join_lookup(keyed_requests, locations, LOCATION_JOIN_KEYS, "left")
    enriched = join_lookup(enriched, servers, "server_key", "left")
    return enriched.select(
        *requests.columns, first_failed_rule(REQUEST_RULES).alias("error_number")
    )


def merge_authorities(
    authorities: DataFrame, accepted_requests: DataFrame, last_id: int
) -> DataFrame:
    """Upsert accepted requests into ``authorities``, adding the ``action`` taken on each row.

    Equivalent to applying each name's requests in order: the first sets the name's casing, the
    retention and the active flag of a new authority, and the last sets the connection columns.
    """
    insert_only_fields = F.struct(
        "name",
        "retention_hours",
        F.expr("endpoint IS NOT NULL AND broker IS NOT NULL AS active"),
    )
    requests_by_name = accepted_requests.groupBy(fold("name").alias("name_key")).agg(
        F.min_by(insert_only_fields, "request_id").alias("first"),
        F.max_by(F.struct(*CONNECTION_COLUMNS), "request_id").alias("last"),
    )
    incoming = assign_ids(requests_by_name, "authority_id", last_id, ["name_key"])
    incoming = incoming.select("authority_id", "first.*", "last.*")
    return upsert_rows(
        authorities, incoming, ["name"], CONNECTION_COLUMNS, ignore_case=True
    )


def deactivate_entities(entities: DataFrame, authorities: DataFrame) -> DataFrame:
    """Set ``active`` to false for the given authorities' entities. Null flags stay null."""
    retired_authorities = authorities.select(
        "authority_id", F.lit(True).alias("retired")
    )
    return (
        join_lookup(entities, retired_authorities, "authority_id", "left")
        .withColumn("active", F.expr("IF(retired AND active, false, active)"))
        .select(*entities.columns)
    )


def set_tracked(
    catalog: DataFrame, selection: DataFrame, on: list[str], tracked: bool
) -> DataFrame:
    """Set ``tracked`` for the catalog rows that match ``selection`` on case-folded join keys."""
    updates = selection.groupBy(*on).agg(F.lit(tracked).alias("switched"))
    return (
        join_lookup(with_catalog_join_keys(catalog), updates, on, "left")
        .withColumn("tracked", F.coalesce("switched", "tracked"))
        .select(*catalog.columns)
    )


def preview_enable_tracking(
    authorities: DataFrame, entities: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Report the effect of enabling tracking per authority, including a count of missing tables."""
    keyed_catalog = with_catalog_join_keys(catalog)
    databases = keyed_catalog.groupBy(*LOCATION_JOIN_KEYS).agg(
        F.bool_or("tracked").alias("any_tracked")
    )
    tables = keyed_catalog.groupBy(*LOCATION_JOIN_KEYS, *TABLE_NAME_JOIN_KEYS).agg(
        F.expr("count_if(NOT tracked) AS untracked")
    )
    registered_tables = (
        with_source_location(entities, authorities)
        .groupBy("authority_id", *LOCATION_JOIN_KEYS, *TABLE_NAME_JOIN_KEYS)
        .count()
    )
    counts = (
        join_lookup(
            registered_tables, tables, LOCATION_JOIN_KEYS + TABLE_NAME_JOIN_KEYS, "left"
        )
        .groupBy("authority_id")
        .agg(
            F.expr("sum(untracked) AS tables_switched_on"),
            F.expr("sum(IF(untracked IS NULL, 0, count)) AS entities_found"),
            F.expr("sum(IF(untracked IS NULL, count, 0)) AS entities_missing"),
        )
    )
    count_cols = ["tables_switched_on", "entities_found", "entities_missing"]
    return (
        join_lookup(
            with_location_keys(authorities), databases, LOCATION_JOIN_KEYS, "left"
        )
        .join(counts, "authority_id", "left")
        .fillna(0, count_cols)
        .selectExpr(
            "authority_id",
            """CASE any_tracked WHEN true THEN 'already_on' WHEN false THEN 'switched_on'
                ELSE 'not_found' END AS status""",
            "IF(NOT any_tracked, retention_hours, NULL) AS applied_retention",
            *count_cols,
        )
    )
