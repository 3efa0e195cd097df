"""Queries on full warehouse-bin snapshots: change capture, merges, keys and referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.row_keys import encode_key
from tidemark.operators import integrity, merge, unique_keys
from tidemark.operators.changes import with_key_columns
from tidemark.operators.snapshots import select_snapshot, get_snapshot_version
from tidemark.plans import capture, history, replicas
from tidemark.queries.common import (
    BIN_CHANGES_CTE,
    BIN_ENTITY_ID,
    BIN_KEY,
    BIN_KEY_SCHEMA,
    BINS_CTE,
    CHANGES_CTE,
    DIFFERENCES_CTE,
    create_store,
)
from tidemark.sources.tables import JOURNAL, SNAPSHOTS

MERGED_COLUMNS = ["quantity", "status"]
ALTERNATE_KEY = ["counted_at", "unit_cost", "active", "note"]
KEY_CANDIDATES = [
    ["sku"],
    ["barcode"],
    ["site_no", "barcode"],
    BIN_KEY,
    ["sku", "counted_at"],
]
SEARCHED_COLUMNS = ["site_no", "sku", "barcode", "quantity", "unit_cost", "counted_at"]
# Self-referencing foreign key: a bin is refilled from another bin in the same snapshot.
REFILL = {
    "snapshot_no": "snapshot_no",
    "refill_site_no": "site_no",
    "refill_sku": "sku",
}

_OLD_AND_NEW = f"""{BINS_CTE},
old AS (FROM bins WHERE snapshot_no = 1), new AS (FROM bins WHERE snapshot_no = 4)"""


def _read_snapshots(spark: SparkSession, folder: str, *numbers: int) -> list[DataFrame]:
    snapshots = SNAPSHOTS.read(spark, folder)
    return [select_snapshot(snapshots, snapshot_no) for snapshot_no in numbers]


def capture_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff consecutive snapshots and write a journal of inserts, updates and deletes."""
    snapshots = SNAPSHOTS.read(spark, folder)
    journal = capture.capture_snapshots(
        create_store(spark, folder), BIN_ENTITY_ID, snapshots, BIN_KEY
    )
    return with_key_columns(journal, BIN_KEY_SCHEMA).select(
        "snapshot_no", *BIN_KEY, "operation", "version", "commit_ts"
    )


CAPTURE_SNAPSHOT_CHANGES_SQL = f"""
WITH {DIFFERENCES_CTE}
SELECT snapshot_no, site_no, sku, operation, version, commit_ts FROM differences"""


def capture_and_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Capture the changes between snapshots and log one net change per key."""
    store = create_store(spark, folder)
    capture.capture_snapshots(
        store, BIN_ENTITY_ID, SNAPSHOTS.read(spark, folder), BIN_KEY
    )
    items = capture.extract_captured(store, BIN_ENTITY_ID).items
    return with_key_columns(items, BIN_KEY_SCHEMA).select(
        *BIN_KEY, "operation", "version", "events"
    )


CAPTURE_AND_EXTRACT_SQL = f"""
WITH {DIFFERENCES_CTE}
SELECT site_no, sku,
    CASE WHEN last(operation ORDER BY snapshot_no) = 'D' THEN 'D'
        WHEN first(operation ORDER BY snapshot_no) = 'I' THEN 'I' ELSE 'U' END AS operation,
    last(version ORDER BY snapshot_no) AS version, count(*) AS events
FROM differences GROUP BY ALL"""


def apply_changes_to_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a replica from snapshot 2 to snapshot 4, updating only keys found in the journal."""
    snapshots = SNAPSHOTS.read(spark, folder)
    store = create_store(spark, folder, JOURNAL)
    replica = replicas.create_replica(
        store,
        "bins",
        select_snapshot(snapshots, 2),
        get_snapshot_version(snapshots, 2),
        BIN_KEY,
    )
    refreshed = replicas.refresh_replica(
        store,
        replica,
        BIN_ENTITY_ID,
        select_snapshot(snapshots, 4),
        BIN_KEY,
        get_snapshot_version(snapshots, 4),
    )
    return refreshed.select(
        *BIN_KEY, "quantity", "unit_cost", "status", "note", "refreshed"
    )


APPLY_CHANGES_TO_REPLICA_SQL = f"""
WITH {CHANGES_CTE}, {BIN_CHANGES_CTE}, {BINS_CTE},
touched AS (
    SELECT site_no, sku, last(operation ORDER BY version, row_key) AS operation FROM bin_changes
    WHERE version > (SELECT coalesce(max(source_version), 0) FROM bins WHERE snapshot_no = 2)
        AND version <= (SELECT max(source_version) FROM bins WHERE snapshot_no = 4)
    GROUP BY ALL)
SELECT site_no, sku, quantity, unit_cost, status, note, snapshot_no = 4 AS refreshed
FROM bins LEFT JOIN touched USING (site_no, sku)
WHERE (snapshot_no = 2 AND operation IS NULL) OR (snapshot_no = 4 AND operation != 'D')"""


def upsert_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert snapshot 4 into a replica of snapshot 1, updating only quantity and status."""
    target, incoming = _read_snapshots(spark, folder, 1, 4)
    store = create_store(spark, folder)
    table = replicas.create_replica(store, "bins", target, keys=BIN_KEY)
    merged = replicas.merge_rows(store, table, incoming, BIN_KEY, MERGED_COLUMNS)
    return merged.select(*BIN_KEY, *MERGED_COLUMNS, "unit_cost", "note", "action")


UPSERT_ROWS_SQL = f"""
WITH {_OLD_AND_NEW}
SELECT site_no, sku,
    last(quantity ORDER BY snapshot_no) AS quantity, last(status ORDER BY snapshot_no) AS status,
    first(unit_cost ORDER BY snapshot_no) AS unit_cost, first(note ORDER BY snapshot_no) AS note,
    CASE WHEN count(*) = 2 THEN 'updated' WHEN max(snapshot_no) = 1 THEN 'kept' ELSE 'inserted' END
        AS action
FROM (FROM old UNION ALL FROM new) GROUP BY ALL"""


def insert_missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Insert missing keys from the other snapshots into snapshot 1, uppercased and inactive."""
    snapshots = SNAPSHOTS.read(spark, folder)
    target = select_snapshot(snapshots, 1).select(*BIN_KEY, "active").distinct()
    incoming = snapshots.filter("snapshot_no != 1")
    return merge.insert_missing(target, incoming, BIN_KEY, ["sku"], {"active": False})


INSERT_MISSING_ROWS_SQL = f"""
WITH {_OLD_AND_NEW}
SELECT site_no, sku, active, false AS added FROM old
UNION ALL
SELECT *, false, true FROM (
    SELECT site_no, upper(rtrim(sku, ' ')) FROM bins
    EXCEPT SELECT site_no, upper(rtrim(sku, ' ')) FROM old)"""


def alternate_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows in snapshot 4 whose barcode is also used by another bin in snapshot 3 or 4."""
    return merge.find_key_conflicts(
        *_read_snapshots(spark, folder, 3, 4), BIN_KEY, ["barcode"]
    )


ALTERNATE_KEY_CONFLICTS_SQL = f"""
WITH {_OLD_AND_NEW}
SELECT new.site_no, new.sku, barcode, count(*) FILTER (other.snapshot_no = 3) AS stored_holders,
    count(*) FILTER (other.snapshot_no = 4) AS batch_holders
FROM new JOIN bins other USING (barcode)
WHERE other.snapshot_no IN (3, 4) AND (other.site_no, other.sku) != (new.site_no, new.sku)
GROUP BY ALL"""


def reconcile_active_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Set ``active`` for each bin in snapshot 1 based on whether it still exists in snapshot 4."""
    target, source = _read_snapshots(spark, folder, 1, 4)
    return merge.reconcile_active(
        target.select(*BIN_KEY, "active").distinct(), source, BIN_KEY
    )


RECONCILE_ACTIVE_FLAGS_SQL = f"""
WITH {_OLD_AND_NEW}
SELECT site_no, sku, flag AS active, flag IS DISTINCT FROM active AS changed
FROM (SELECT site_no, sku, old.active,
        CASE WHEN new.snapshot_no = 4 THEN true WHEN old.active IS NOT NULL THEN false END AS flag
    FROM old LEFT JOIN new USING (site_no, sku))"""


def replace_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    """For SKUs with status ``counting`` in snapshot 1, replace all bins with those in snapshot 4."""
    bins = SNAPSHOTS.read(spark, folder).select(
        "sku", "site_no", *MERGED_COLUMNS, "snapshot_no"
    )
    target = bins.filter("snapshot_no = 1")
    incoming = bins.filter("snapshot_no = 4")
    return merge.replace_children(
        target, incoming, target.filter("status = 'counting'"), ["sku"]
    ).distinct()


REPLACE_CHILD_ROWS_SQL = f"""
WITH {_OLD_AND_NEW}
SELECT sku, site_no, quantity, status, snapshot_no FROM bins
WHERE snapshot_no = if(sku IN (SELECT sku FROM old WHERE status = 'counting'), 4, 1)"""


def encode_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each bin's primary key and a mixed-type alternate key as JSON strings."""
    bins = (
        SNAPSHOTS.read(spark, folder)
        .select("snapshot_no", *BIN_KEY, *ALTERNATE_KEY)
        .distinct()
    )
    return bins.select(
        "snapshot_no",
        encode_key(bins.schema, BIN_KEY).alias("row_key"),
        encode_key(bins.schema, ALTERNATE_KEY).alias("alt_key"),
    )


ENCODE_ROW_KEYS_SQL = f"""
WITH {BINS_CTE}
SELECT snapshot_no, json_object('site_no', site_no::VARCHAR, 'sku', sku)::VARCHAR AS row_key,
    CASE WHEN {" AND ".join(f"{name} IS NOT NULL" for name in ALTERNATE_KEY)} THEN json_object(
        'counted_at', strftime(counted_at, '%Y-%m-%d %H:%M:%S.%f'), 'unit_cost', unit_cost::VARCHAR,
        'active', active::VARCHAR, 'note', note)::VARCHAR END AS alt_key
FROM bins"""


def profile_candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Profile five candidate keys per snapshot and choose the first that is unique and non-null."""
    bins = SNAPSHOTS.read(spark, folder).select(
        "snapshot_no", *BIN_KEY, "barcode", "counted_at"
    )
    return unique_keys.profile_keys(bins.distinct(), KEY_CANDIDATES, by=["snapshot_no"])


_CANDIDATE_VALUES = " UNION ALL ".join(
    f"""SELECT snapshot_no, {candidate_no} AS candidate_no, count(*) AS copies,
        {" AND ".join(f"{name} IS NOT NULL" for name in columns)} AS complete
    FROM bins GROUP BY snapshot_no, {", ".join(columns)}"""
    for candidate_no, columns in enumerate(KEY_CANDIDATES, 1)
)
PROFILE_CANDIDATE_KEYS_SQL = f"""
WITH {BINS_CTE},
profiles AS (
    SELECT snapshot_no, candidate_no, sum(copies)::BIGINT AS row_count,
        sum(if(complete, 0, copies))::BIGINT AS null_key_rows,
        count(*) FILTER (complete) AS distinct_keys,
        count(*) FILTER (complete AND copies > 1) AS duplicated_keys,
        row_count = distinct_keys AS is_key
    FROM ({_CANDIDATE_VALUES}) GROUP BY snapshot_no, candidate_no)
SELECT *, is_key AND row_number() OVER (PARTITION BY snapshot_no, is_key ORDER BY candidate_no) = 1
    AS chosen
FROM profiles"""


def minimal_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find all minimal unique column combinations in each snapshot."""
    bins = (
        SNAPSHOTS.read(spark, folder)
        .select("snapshot_no", *SEARCHED_COLUMNS)
        .distinct()
    )
    return unique_keys.minimal_unique_keys(
        bins, SEARCHED_COLUMNS, by=["snapshot_no"]
    ).select(
        "snapshot_no",
        F.array_join("key_columns", ", ").alias("column_list"),
        F.size("key_columns").alias("column_count"),
        "has_nulls",
    )


MINIMAL_UNIQUE_KEYS_SQL = f"""
WITH {BINS_CTE},
sets AS (
    SELECT mask,
        [bit + 1 FOR bit IN range({len(SEARCHED_COLUMNS)}) IF mask >> bit & 1 = 1] AS places
    FROM range(1, {2 ** len(SEARCHED_COLUMNS)}) masks(mask)),
projected AS (
    SELECT snapshot_no, mask, places,
        list_select([{", ".join(f"{name}::VARCHAR" for name in SEARCHED_COLUMNS)}], places) AS value
    FROM bins, sets),
unique_sets AS (
    SELECT snapshot_no, mask, places, bool_or(list_count(value) < len(value)) AS has_nulls
    FROM projected GROUP BY ALL HAVING count(DISTINCT value) = count(*))
SELECT snapshot_no, array_to_string(list_select({SEARCHED_COLUMNS}, places), ', ') AS column_list,
    len(places)::INT AS column_count, has_nulls
FROM unique_sets u WHERE NOT EXISTS (
    FROM unique_sets part
    WHERE part.snapshot_no = u.snapshot_no
        AND part.mask != u.mask AND part.mask & u.mask = part.mask)"""


def composite_reference_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find bins that reference a refill bin missing from the same snapshot."""
    snapshots = SNAPSHOTS.read(spark, folder)
    orphans = integrity.find_orphans(snapshots, snapshots, REFILL)
    return orphans.select(
        "snapshot_no", *BIN_KEY, "refill_site_no", "refill_sku"
    ).distinct()


_ORPHANS = f"""{BINS_CTE},
orphans AS (
    SELECT snapshot_no, site_no, sku, refill_site_no, refill_sku FROM bins b
    WHERE refill_site_no IS NOT NULL AND refill_sku IS NOT NULL AND NOT EXISTS (
        FROM bins p
        WHERE p.snapshot_no = b.snapshot_no
            AND p.site_no = b.refill_site_no AND p.sku = b.refill_sku))"""
COMPOSITE_REFERENCE_ORPHANS_SQL = f"WITH {_ORPHANS} SELECT * FROM orphans"


def cascade_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Write the snapshots without bins whose refill chain is broken, and return those orphans."""
    orphans = replicas.store_without_orphans(
        create_store(spark, folder), SNAPSHOTS, SNAPSHOTS.read(spark, folder), REFILL
    )
    return orphans.selectExpr(
        "snapshot_no",
        *BIN_KEY,
        "depth",
        "missing.site_no AS missing_site_no",
        "missing.sku AS missing_sku",
    )


CASCADE_ORPHANS_SQL = f"""
WITH RECURSIVE {_ORPHANS},
removed(snapshot_no, site_no, sku, depth, missing_site_no, missing_sku) AS (
    SELECT snapshot_no, site_no, sku, 1, refill_site_no, refill_sku FROM orphans
    UNION ALL
    SELECT b.snapshot_no, b.site_no, b.sku, depth + 1, missing_site_no, missing_sku
    FROM removed r JOIN bins b
        ON b.snapshot_no = r.snapshot_no AND b.refill_site_no = r.site_no AND b.refill_sku = r.sku)
SELECT * FROM removed"""


def maintain_row_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each bin's SCD Type 2 history, with validity periods and the changes that closed them."""
    snapshots = SNAPSHOTS.read(spark, folder)
    store = create_store(spark, folder)
    for (snapshot_no,) in sorted(snapshots.select("snapshot_no").distinct().collect()):
        history.apply_export(
            store, snapshots.filter(F.col("snapshot_no") == snapshot_no), BIN_KEY
        )
    return history.read_history(store, snapshots).select(
        *(*BIN_KEY, "period_no", "quantity", "unit_cost", "status"),
        *("valid_from", "valid_to", "ended_by", "changed_columns"),
    )


_PAYLOAD = "barcode quantity unit_cost status active note counted_at refill_site_no refill_sku".split()
_CHANGED = ", ".join(f"IF(b.{c} IS DISTINCT FROM n.{c}, '{c}', NULL)" for c in _PAYLOAD)

MAINTAIN_ROW_HISTORY_SQL = f"""
WITH {BINS_CTE},
times AS (
    SELECT snapshot_no, max(taken_at) AS since, lead(snapshot_no) OVER turn AS next_no,
        lead(max(taken_at)) OVER turn AS until
    FROM bins GROUP BY snapshot_no WINDOW turn AS (ORDER BY snapshot_no)),
steps AS (
    SELECT b.*, since, until, concat_ws(',', {_CHANGED}) AS changed, CASE
        WHEN next_no IS NULL THEN NULL WHEN n.sku IS NULL THEN 'D' WHEN changed != '' THEN 'U'
        END AS ending
    FROM bins b JOIN times USING (snapshot_no)
    LEFT JOIN bins n ON n.snapshot_no = next_no AND n.site_no = b.site_no AND n.sku = b.sku),
periods AS (
    SELECT *, 1 + count(ending) OVER (PARTITION BY site_no, sku ORDER BY snapshot_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS period_no
    FROM steps)
SELECT site_no, sku, period_no::INT AS period_no, quantity, unit_cost, status,
    first(since ORDER BY snapshot_no) AS valid_from,
    max(until) FILTER (ending IS NOT NULL) AS valid_to, max(ending) AS ended_by,
    max(changed) FILTER (ending = 'U') AS changed_columns
FROM periods GROUP BY ALL"""
