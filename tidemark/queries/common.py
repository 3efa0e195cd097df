"""Shared query helpers: store setup, warehouse-bin table definitions and SQL fragments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.sources.scratch import new_scratch_path
from tidemark.sources.store import Store
from tidemark.sources.tables import JOURNAL, Table

# The warehouse-bin table is the entity for which full snapshots are available.
BIN_ENTITY_ID = 3
BIN_KEY_SCHEMA = StructType(
    [StructField("site_no", LongType()), StructField("sku", StringType())]
)
BIN_KEY = BIN_KEY_SCHEMA.names

# Line length for exported text files, short enough for editors and line-based tools.
LINE_BYTES = 2048


def create_store(spark: SparkSession, folder: str, *tables: Table) -> Store:
    """Create a store in the shared scratch directory, seeded with the given input tables."""
    store = Store(spark, new_scratch_path(spark, "store"))
    store.adopt(folder, *tables)
    return store


def read(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read the given input tables from ``folder``."""
    return [table.read(spark, folder) for table in tables]


def read_bin_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Read the journal rows for the warehouse-bin table."""
    return JOURNAL.read(spark, folder).filter(F.col("entity_id") == BIN_ENTITY_ID)


def context_hex() -> Column:
    """Hex-encode the binary ``context`` column for display."""
    return F.hex("context").alias("context_hex")


CHANGES_CTE = """changes AS (
    SELECT DISTINCT * FROM change_journal
    WHERE row_key IS NOT NULL AND version > 0 AND operation IN ('I', 'U', 'D'))"""

WATERMARKS_CTE = "marks AS (SELECT entity_id, max(version) AS mark FROM version_log GROUP BY entity_id)"

PENDING_CTE = f"""{CHANGES_CTE}, {WATERMARKS_CTE},
pending AS (
    SELECT changes.*, coalesce(mark, 0) AS mark FROM changes LEFT JOIN marks USING (entity_id)
    WHERE version > coalesce(marks.mark, 0))"""

LOGGED_CTE = """logged AS (
    SELECT item_log.*, entity_id, started FROM item_log JOIN version_log USING (run_id))"""

NET_OPERATION_SQL = """CASE WHEN last(operation ORDER BY version) = 'D' THEN 'D'
    WHEN first(operation ORDER BY version) = 'I' THEN 'I' ELSE 'U' END"""

NET_COLUMNS_SQL = f"""max(version) AS version, {NET_OPERATION_SQL} AS operation,
    hex(last(context ORDER BY version)) AS context_hex"""

OPERATION_COUNTS_SQL = """count(*) FILTER (operation = 'I') AS inserts,
    count(*) FILTER (operation = 'U') AS updates, count(*) FILTER (operation = 'D') AS deletes"""


def names_match_sql(left: str, right: str, *columns: str) -> str:
    """Build a SQL join condition on name columns, ignoring case and trailing spaces."""
    return " AND ".join(
        f"upper(rtrim({left}.{name}, ' ')) = upper(rtrim({right}.{name}, ' '))"
        for name in columns
    )


MATCHES_CTE = f"""matches AS (
    SELECT e.entity_id, e.authority_id, s.* FROM entities e JOIN authorities a USING (authority_id)
    JOIN source_tables s ON {names_match_sql("a", "s", "server_name", "database_name")}
        AND {names_match_sql("e", "s", "schema_name", "name")})"""

TRACKED_CTE = f"""{MATCHES_CTE},
tracked_entities AS (
    SELECT * FROM entities
    WHERE active AND entity_id IN (SELECT entity_id FROM matches WHERE tracked))"""

BIN_CHANGES_CTE = f"""bin_changes AS (
    SELECT * FROM (
        SELECT *, try_cast(try_cast(row_key AS JSON) ->> 'site_no' AS BIGINT) AS site_no,
            try_cast(row_key AS JSON) ->> 'sku' AS sku
        FROM changes WHERE entity_id = {BIN_ENTITY_ID})
    WHERE site_no IS NOT NULL AND sku IS NOT NULL)"""

BINS_CTE = "bins AS (SELECT DISTINCT * FROM balance_snapshots)"

DIFFERENCES_CTE = f"""{BINS_CTE},
exports AS (
    SELECT snapshot_no, max(source_version) AS version, max(taken_at) AS commit_ts,
        lag(snapshot_no) OVER (ORDER BY snapshot_no) AS previous_no,
        lag(max(source_version)) OVER (ORDER BY snapshot_no) AS previous_version
    FROM bins GROUP BY snapshot_no),
payloads AS (
    SELECT snapshot_no AS export_no, site_no, sku,
        struct_pack(barcode, quantity, unit_cost, status, active, note, counted_at,
            refill_site_no, refill_sku) AS payload
    FROM bins),
differences AS (
    SELECT snapshot_no, site_no, sku, version, previous_version, commit_ts,
        CASE WHEN earlier IS NULL THEN 'I' WHEN later IS NULL THEN 'D' ELSE 'U' END AS operation
    FROM (SELECT snapshot_no, site_no, sku, payload AS earlier
          FROM payloads JOIN exports ON export_no = previous_no)
    FULL JOIN (SELECT export_no AS snapshot_no, site_no, sku, payload AS later FROM payloads)
        USING (snapshot_no, site_no, sku)
    JOIN exports USING (snapshot_no)
    WHERE previous_no IS NOT NULL AND earlier IS DISTINCT FROM later)"""
