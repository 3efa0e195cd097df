"""Change activity reports: commit summaries, hot keys, daily volume and consumer catch-up."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import timestamp_literal
from tidemark.operators.changes import (
    CHANGE_KEY_COLUMNS,
    KEY_COLUMNS,
    OPERATIONS,
    deduplicate_changes,
    net_changes,
    operation_counts,
)
from tidemark.operators.skew import SkewAwareGroups, PrecedingAggregator
from tidemark.operators.tracking import logged_items, with_authority

COUNT_COLUMNS = ["inserts", "updates", "deletes"]


def commit_summaries(journal: DataFrame, entities: DataFrame) -> DataFrame:
    """Return one row per source transaction, grouping changes by authority and version."""
    changes = with_authority(journal, entities)
    commits = SkewAwareGroups(changes, ["authority_id"]).process(
        changes, _commits, distinct_by=CHANGE_KEY_COLUMNS
    )
    return commits.select(
        "authority_id",
        "version",
        "previous_version",
        "entity_count",
        *COUNT_COLUMNS,
        "commit_ts",
        "complete_at",
    )


def hottest_keys(journal: DataFrame, entities: DataFrame, top: int = 10) -> DataFrame:
    """Return each authority's ``top`` most frequently changed keys and their share of its changes.

    Spark applies the rank limit in every task before the shuffle, so only candidate rows are
    shuffled for the final ranking, even for a large authority.
    """
    key_counts = (
        deduplicate_changes(journal)
        .groupBy(*KEY_COLUMNS)
        .agg(F.count("*").alias("changes"))
    )
    key_counts = with_authority(key_counts, entities, skewed_like=journal)
    totals = key_counts.groupBy("authority_id").agg(F.sum("changes").alias("total"))
    rank_window = Window.partitionBy("authority_id").orderBy(
        F.desc("changes"), *KEY_COLUMNS
    )
    top_keys = key_counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top
    )
    return top_keys.join(totals, "authority_id").selectExpr(
        "authority_id",
        "place",
        *KEY_COLUMNS,
        "changes",
        "changes / total AS change_share",
    )


def change_volume(journal: DataFrame, entities: DataFrame) -> DataFrame:
    """Count daily changes per entity, per authority (null entity) and overall (both IDs null)."""
    dated_journal = journal.withColumn("commit_date", F.to_date("commit_ts"))
    entity_counts = (
        deduplicate_changes(dated_journal, "operation", "commit_date")
        .groupBy("commit_date", "entity_id")
        .agg(*operation_counts(), F.count_distinct("row_key").alias("changed_keys"))
    )
    group_cols = ["commit_date", "authority_id", "entity_id"]
    return (
        with_authority(entity_counts, entities, skewed_like=journal)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(*_sums(*COUNT_COLUMNS, "changed_keys"))
        .withColumn(
            "changes_per_key", F.expr("(inserts + updates + deletes) / changed_keys")
        )
    )


def net_items_since(
    item_log: DataFrame, version_log: DataFrame, since: datetime
) -> DataFrame:
    """Aggregate items from runs started at or after ``since`` into one net change per key."""
    missed_runs = version_log.filter(F.col("started") >= timestamp_literal(since))
    items = logged_items(
        item_log.filter(F.col("operation").isin(*OPERATIONS)), missed_runs
    )
    run_count = F.count_distinct("run_id").alias("runs")
    return net_changes(
        items, KEY_COLUMNS, run_count, order=F.struct("version", "item_id")
    )


def _commits(journal: DataFrame, preceding: PrecedingAggregator) -> DataFrame:
    changes = deduplicate_changes(
        journal, "authority_id", "operation", "commit_ts", "landed_ts"
    )
    commits = changes.groupBy("authority_id", "version").agg(
        F.count_distinct("entity_id").alias("entity_count"),
        *operation_counts(),
        F.min("commit_ts").alias("commit_ts"),
        F.max("landed_ts").alias("complete_at"),
    )
    return preceding(commits, ["version"], previous_version=(F.max, "version"))


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
