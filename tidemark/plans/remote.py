"""Direct extraction from a live source database, without a stored journal."""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidemark.errors import Problem
from tidemark.functions.names import TABLE_NAME_JOIN_KEYS, with_table_name_keys
from tidemark.operators.quarantine import first_failed_rule
from tidemark.operators.tracking import (
    extract_authority,
    filter_by_ids,
    with_watermarks,
)
from tidemark.plans.bookkeeping import job, log_errors
from tidemark.plans.extraction import Feed, extract_from
from tidemark.sources.database import SourceDatabase
from tidemark.sources.scratch import materialize
from tidemark.sources.store import Store
from tidemark.sources.tables import ENTITIES, JOURNAL, VERSION_LOG

# Each table is a separate relation, so limit how many are read in a single Spark plan.
TABLES_PER_PLAN = 64

_SOURCE_CHECKS = {
    Problem.UNTRACKED: "keys IS NOT NULL",
    Problem.STALE: "mark >= min_valid_version",
}


@job
def extract_from_database(
    store: Store, authority_id: int, database: SourceDatabase
) -> DataFrame:
    """Log one run for each active entity of an authority, read from its database; return the runs.

    Tracked tables, their keys and their minimum valid versions come from the database. An entity
    that is untracked, or whose watermark is past source retention, gets an error record instead.
    """
    checked_df = _check_source_entities(store, authority_id, database)
    log_errors(
        store,
        checked_df.select("entity_id", "mark", "error_number"),
        "extract_from_database",
    )

    runs = VERSION_LOG.no_rows(store.spark)
    for entity_ids, journal in _iter_journal_batches(database, checked_df):
        watermarks = filter_by_ids(checked_df, "entity_id", entity_ids).select(
            "entity_id", "mark"
        )
        runs = runs.unionByName(extract_from(store, journal, watermarks).runs)
    return runs


def feed_from_database(
    store: Store, authority_id: int, database: SourceDatabase
) -> Feed:
    """Preview ``extract_from_database`` without writing logs or advancing watermarks."""
    checked_df = _check_source_entities(store, authority_id, database)
    changes = JOURNAL.no_rows(store.spark)
    for _, journal in _iter_journal_batches(database, checked_df):
        changes = changes.unionByName(journal, allowMissingColumns=True)
    stale_df = checked_df.filter(F.col("error_number") == Problem.STALE.number)
    return Feed(
        extract_authority(changes, checked_df),
        stale_df.select("entity_id", "authority_id", "mark"),
    )


def _check_source_entities(
    store: Store, authority_id: int, database: SourceDatabase
) -> DataFrame:
    entities = filter_by_ids(
        store.read(ENTITIES), "authority_id", [authority_id]
    ).filter("active")
    entity_tables = with_table_name_keys(entities).select(
        "entity_id", "authority_id", *TABLE_NAME_JOIN_KEYS
    )
    tracked_tables = with_table_name_keys(database.tracked_tables())
    return materialize(
        with_watermarks(entity_tables, store.read(VERSION_LOG))
        .join(
            tracked_tables.dropDuplicates(TABLE_NAME_JOIN_KEYS),
            TABLE_NAME_JOIN_KEYS,
            "left",
        )
        .withColumn("error_number", first_failed_rule(_SOURCE_CHECKS))
    )


def _iter_journal_batches(
    database: SourceDatabase, checked_df: DataFrame
) -> Iterator[tuple[list, DataFrame]]:
    """Yield the ids and changes of eligible entities in batches of up to ``TABLES_PER_PLAN``."""
    eligible_rows = checked_df.filter("error_number IS NULL").toLocalIterator()
    for tables in batched(eligible_rows, TABLES_PER_PLAN):
        # Materialize to read the live source only once; a retry could otherwise see different rows.
        journal = materialize(
            reduce(DataFrame.union, (_read_table_journal(database, t) for t in tables))
        )
        yield [table.entity_id for table in tables], journal


def _read_table_journal(database: SourceDatabase, table: Row) -> DataFrame:
    changes = database.changes(
        table.schema_name, table.name, table.keys, table.mark, table.current_version
    )
    return changes.withColumn("entity_id", F.lit(table.entity_id).cast("long"))
