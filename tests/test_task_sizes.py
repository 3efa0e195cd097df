"""Joins, ordered scans and loads scale their task count with the input, so task size stays bounded."""

import pytest
from pyspark.sql import functions as F

from tests.event_log import measured
from tests.support import at, sort_rows, rows
from tidemark.operators.changes import key_lifetimes
from tidemark.operators.skew import join_lookup
from tidemark.plans.publishing import export_audit_report
from tidemark.reports.activity import commit_summaries
from tidemark.reports.health import extraction_lag, needed_retention
from tidemark.reports.trails import audit_trail_parts, audit_trails
from tidemark.session import GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from tidemark.sources.tables import ITEM_LOG, JOURNAL, VERSION_LOG

ROWS, TASK_ROWS = 40_000, 1_000


@pytest.fixture(autouse=True)
def small_tasks(spark):
    for name in (GROUP_ROWS_SETTING, TASK_ROWS_SETTING):
        spark.conf.set(name, TASK_ROWS)
    yield
    for name in (GROUP_ROWS_SETTING, TASK_ROWS_SETTING):
        spark.conf.unset(name)


@pytest.fixture
def journal(spark):
    """A journal of 1,801 keys. One hot key has 10% of the changes, less than an average shuffle partition."""
    return spark.range(ROWS, numPartitions=2).selectExpr(
        "IF(id % 10 = 0, 0, id % 2000) AS entity_id",
        "string(entity_id) AS row_key",
        "id + 1 AS version",
        "'U' AS operation",
        "TIMESTAMP_NTZ '2024-05-01 00:00:00' AS commit_ts",
        "TIMESTAMP_NTZ '2024-05-01 02:00:00' AS landed_ts",
    )


@pytest.fixture
def one_key(spark):
    """A journal with twice as many changes, all for one key. The first 100 are duplicated."""
    return spark.range(2 * ROWS + 100, numPartitions=2).selectExpr(
        f"id DIV {3 * ROWS} AS entity_id",
        "string(entity_id) AS row_key",
        f"id % {2 * ROWS} + 1 AS version",
        "'U' AS operation",
        "TIMESTAMP_NTZ '2024-05-01 00:00:00' AS commit_ts",
    )


@pytest.fixture
def entities(spark):
    return spark.range(2000).selectExpr(
        "id AS entity_id",
        "id AS authority_id",
        "true AS active",
        "0L AS min_valid_version",
    )


@pytest.fixture
def runs(entities):
    started_expr = "TIMESTAMP_NTZ '2024-05-01 02:00:00' AS started"
    return entities.selectExpr("entity_id", f"{ROWS}L AS version", started_expr)


@pytest.fixture
def from_start_to_end(spark, unmerged_partitions):
    """Run a job with auto-broadcast disabled and check its task sizes, including any eager steps."""

    def run_job(job, *args, skew_factor=3) -> list:
        with measured(spark) as metrics:
            result_rows = job(*args).collect()
        assert metrics.largest_task_rows < skew_factor * TASK_ROWS
        return result_rows

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield run_job
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def collect_and_check_task_sizes(df) -> list:
    with measured(df.sparkSession) as metrics:
        result_rows = df.collect()
    assert metrics.largest_task_rows < 3 * TASK_ROWS
    return result_rows


def test_key_lifetimes(journal):
    lifetimes = collect_and_check_task_sizes(key_lifetimes(journal))
    assert sorted(row.updates for row in lifetimes) == [20] * 1800 + [4000]


def test_needed_retention(spark, journal, runs, entities):
    authorities = spark.range(10).selectExpr(
        "id AS authority_id", "1 AS retention_hours"
    )
    retention = collect_and_check_task_sizes(
        needed_retention(journal, runs, entities, authorities, at(9))
    )
    assert [(row.needed_hours, row.entities_at_risk) for row in retention] == [
        (2, 1)
    ] * 10


def test_commit_summaries(journal, entities):
    commits = collect_and_check_task_sizes(commit_summaries(journal, entities))
    previous_versions = {
        row.version: row.previous_version for row in commits if row.authority_id == 0
    }
    assert len(commits) == ROWS
    assert previous_versions == {1: None} | {
        version: version - 10 for version in range(11, ROWS, 10)
    }


def test_extraction_lag(journal, runs):
    staggered_df = journal.withColumn(
        "commit_ts", F.expr("landed_ts - version * INTERVAL 1 SECOND")
    )
    lags = {
        lag.entity_id: lag
        for lag in collect_and_check_task_sizes(extraction_lag(staggered_df, runs))
    }
    assert len(lags) == 1801
    assert (lags[0].covered, lags[0].p50_lag_s, lags[0].max_lag_s) == (
        4000,
        19_991,
        39_991,
    )


def test_audit_trail_parts(journal):
    items = journal.withColumnRenamed("landed_ts", "started")
    parts = collect_and_check_task_sizes(audit_trail_parts(items, 500))
    hot_key_parts = sorted(
        (part.part_no, part.text) for part in parts if part.entity_id == 0
    )
    assert sum(part.entries for part in parts) == ROWS
    assert ", ".join(text for _, text in hot_key_parts) == ", ".join(
        f"U@{n}" for n in range(1, ROWS, 10)
    )


def test_audit_trails(journal):
    trails = collect_and_check_task_sizes(
        audit_trails(journal.withColumnRenamed("landed_ts", "started"))
    )
    assert sorted(trail.entries for trail in trails) == [20] * 1800 + [4000]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffled_lookup_join(spark, from_start_to_end, how):
    skewed_df = spark.range(ROWS, numPartitions=8).selectExpr(
        "CASE id % 10 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 2000 END AS k"
    )
    lookup_df = spark.range(1500).selectExpr("id % 1000 AS k", "id AS v")
    joined_rows = from_start_to_end(join_lookup, skewed_df, lookup_df, "k", how)
    assert sort_rows(map(tuple, joined_rows)) == rows(
        skewed_df.join(lookup_df, "k", how)
    )


def test_needed_retention_with_many_entities(
    spark, from_start_to_end, journal, runs, entities
):
    uniform_df = journal.withColumn("entity_id", F.col("version") % 2000)
    authorities = spark.range(10).selectExpr(
        "id AS authority_id", "1 AS retention_hours"
    )
    retention = from_start_to_end(
        needed_retention, uniform_df, runs, entities, authorities, at(9)
    )
    assert [(row.needed_hours, row.entities_at_risk) for row in retention] == [
        (2, 1)
    ] * 10


def test_commit_summaries_with_single_bulk_commit(from_start_to_end, journal, entities):
    key_columns = {
        "entity_id": F.expr("version % 400"),
        "row_key": F.expr("string(version)"),
    }
    bulk_commit_df = journal.withColumns(key_columns).withColumn(
        "version", F.expr("least(version, 1)")
    )
    with_duplicates_df = bulk_commit_df.union(bulk_commit_df.filter("entity_id < 5"))
    single_source_entities = entities.withColumn(
        "authority_id", F.expr("entity_id DIV 2000")
    )
    (commit,) = from_start_to_end(
        commit_summaries, with_duplicates_df, single_source_entities
    )
    assert tuple(commit) == (0, 1, None, 400, 0, ROWS, 0, at(0), at(2))


def test_extraction_lag_with_single_large_entity(from_start_to_end, one_key, runs):
    # Blocks are hash-partitioned, so a few share a task. A regular shuffle partition would hold ten.
    (lag,) = from_start_to_end(extraction_lag, one_key, runs, skew_factor=7)
    assert tuple(lag) == (0, ROWS, ROWS, 7200, 7200, 7200)


def test_audit_report_with_single_hot_key(
    spark, store, tmp_path, from_start_to_end, one_key
):
    items = one_key.withColumns(
        {"item_id": F.col("version"), "run_id": F.col("version") % 2000}
    )
    store.append(ITEM_LOG, items.drop("entity_id", "commit_ts"))
    store.append(
        VERSION_LOG, spark.range(2000).selectExpr("id AS run_id", "0L AS entity_id")
    )
    lines = from_start_to_end(
        export_audit_report, store, tmp_path / "report", 500, skew_factor=7
    )
    trail = ", ".join(
        line.text for line in sorted(lines, key=lambda line: line.part_no)
    )
    assert trail.split(", ") == [f"U@{n + 1}" for n in range(2 * ROWS)]


def test_audit_trail_with_single_hot_key(from_start_to_end, one_key):
    items = one_key.withColumnRenamed("commit_ts", "started")
    (row,) = from_start_to_end(audit_trails, items, skew_factor=7)
    assert row.trail.split(", ") == [f"U@{n + 1}" for n in range(2 * ROWS)]
