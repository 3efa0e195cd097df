"""Extraction health metrics: backlog, lag, retention risk, polling regularity and incidents."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.names import fold
from tidemark.functions.times import (
    hours_interval,
    timestamp_literal,
    seconds_between,
    to_whole_seconds,
)
from tidemark.operators.changes import (
    CHANGE_KEY_COLUMNS,
    KEY_COLUMNS,
    deduplicate_changes,
    filter_valid_changes,
)
from tidemark.operators.retention import entity_retention
from tidemark.operators.skew import SkewAwareGroups, PrecedingAggregator, join_lookup
from tidemark.operators.tracking import filter_pending, with_watermarks
from tidemark.sources.scratch import materialize


def backlog_by_authority(
    journal: DataFrame,
    version_log: DataFrame,
    entities: DataFrame,
    authorities: DataFrame,
) -> DataFrame:
    """Summarize pending changes of active entities per authority, with zero counts if none."""
    per_entity = (
        deduplicate_changes(filter_pending(journal, version_log), "commit_ts")
        .groupBy("entity_id")
        .agg(
            F.max("version").alias("version"),
            F.count_distinct("row_key").alias("keys"),
            F.count("*").alias("changes"),
            F.min("commit_ts").alias("commit_ts"),
        )
    )
    per_authority = (
        per_entity.join(entities.filter("active"), "entity_id")
        .groupBy("authority_id")
        .agg(
            F.max("version").alias("max_version"),
            F.sum("keys").alias("change_count"),
            F.sum("changes").alias("raw_changes"),
            F.count("*").alias("pending_entities"),
            F.min("commit_ts").alias("oldest_commit"),
        )
    )
    return (
        authorities.select("authority_id")
        .join(per_authority, "authority_id", "left")
        .fillna(0, ["change_count", "raw_changes", "pending_entities"])
    )


def retention_loss(
    journal: DataFrame,
    version_log: DataFrame,
    entities: DataFrame,
    authorities: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Count the pending changes per active entity that a cleanup at ``as_of`` would delete.

    A key is lost if all of its pending changes have expired. ``next_deadline`` is when the oldest
    remaining change expires.
    """
    retention = entity_retention(entities.filter("active"), authorities)
    pending = join_lookup(filter_pending(journal, version_log), retention, "entity_id")
    pending = pending.withColumn(
        "deadline", F.col("commit_ts") + hours_interval("retention_hours")
    )
    is_expired = F.col("deadline") < timestamp_literal(as_of)
    per_key = (
        deduplicate_changes(pending, "mark", "deadline")
        .groupBy(*KEY_COLUMNS, "mark")
        .agg(
            F.count("*").alias("changes"),
            F.count_if(is_expired).alias("lost"),
            F.min(F.when(~is_expired, F.col("deadline"))).alias("deadline"),
        )
    )
    return per_key.groupBy("entity_id", "mark").agg(
        F.sum("changes").alias("pending_changes"),
        F.sum("lost").alias("lost_changes"),
        F.expr("count_if(lost = changes) AS lost_keys"),
        F.min("deadline").alias("next_deadline"),
    )


def extraction_lag(journal: DataFrame, version_log: DataFrame) -> DataFrame:
    """Compute exact percentiles of the seconds from a change's commit to the first run covering it.

    Changes and runs are unioned and ordered by descending version per entity, so the covering run
    is given by the running minimum of start times. Percentiles are computed from a lag histogram.
    """
    entity_groups, histogram = _compute_lags(journal, version_log)
    histogram = materialize(histogram)
    totals = histogram.groupBy("entity_id").agg(
        F.expr("sum(IF(lag IS NULL, 0, changes)) AS covered"),
        F.expr("sum(IF(lag IS NULL, changes, 0)) AS uncovered"),
    )
    return entity_groups.process(
        join_lookup(histogram, totals, "entity_id"), _lag_percentiles
    )


def needed_retention(
    journal: DataFrame,
    version_log: DataFrame,
    entities: DataFrame,
    authorities: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Compute the retention hours each authority needed to avoid data loss in active entities.

    This is the longest extraction lag, or age of a change still pending at ``as_of``. The result
    includes the ``slowest_entity_id`` and counts an entity as at risk if its lag exceeds the
    retention or it has already lost changes. The lag of expired changes cannot be measured, so if
    an entity has any, ``is_lower_bound`` indicates that the actual requirement may be higher.
    """
    extraction_lags = _compute_lags(journal, version_log)[1].selectExpr(
        "entity_id", "lag AS wait_s"
    )
    pending = filter_pending(journal, version_log).withColumn(
        "now", timestamp_literal(as_of)
    )
    wait_times = extraction_lags.union(
        pending.select("entity_id", seconds_between("commit_ts", "now"))
    )
    needed_hours = F.expr("greatest(ceil(max(wait_s) / 3600), 0) AS hours")
    per_entity = (
        with_watermarks(entities.filter("active"), version_log)
        .join(wait_times.groupBy("entity_id").agg(needed_hours), "entity_id", "left")
        .filter("hours IS NOT NULL OR min_valid_version > 0")
        .fillna(0, "hours")
    )
    return (
        join_lookup(
            per_entity,
            authorities.select("authority_id", "retention_hours"),
            "authority_id",
            skewed_like=entities,
        )
        .groupBy("authority_id", "retention_hours")
        .agg(
            F.max("hours").alias("needed_hours"),
            F.expr("min_by(entity_id, struct(-hours, entity_id)) AS slowest_entity_id"),
            F.expr(
                "count_if(hours > retention_hours OR mark < min_valid_version)"
            ).alias("entities_at_risk"),
            F.expr("bool_or(min_valid_version > 0) AS is_lower_bound"),
        )
    )


def polling_health(version_log: DataFrame, entities: DataFrame) -> DataFrame:
    """Return each entity's empty-run counts, longest gap between runs, and throughput."""
    runs = SkewAwareGroups(version_log, ["entity_id"]).preceding(
        version_log.select(
            "entity_id", "run_id", "started", "change_count", "duration_s"
        ),
        ["started", "run_id"],
        previous_start=(F.max, "started"),
        useful_before=(F.sum, F.expr("CAST(change_count != 0 AS INT)")),
    )
    # Gaps and islands: runs with the same number of preceding non-empty runs form one streak of
    # empty runs, plus the non-empty run that ends it.
    streaks = runs.groupBy(
        "entity_id", F.expr("coalesce(useful_before, 0) AS streak")
    ).agg(
        F.count("*").alias("runs"),
        F.expr("count_if(change_count = 0) AS empty_runs"),
        F.sum("change_count").alias("changes"),
        F.max("started").alias("started"),
        F.max(seconds_between("previous_start", "started")).alias("gap"),
        F.expr("sum(IF(duration_s > 0, change_count, NULL)) AS timed_changes"),
        F.expr("sum(IF(duration_s > 0, duration_s, NULL)) AS seconds"),
    )
    per_entity = streaks.groupBy("entity_id").agg(
        F.sum("runs").alias("runs"),
        F.sum("empty_runs").alias("empty_runs"),
        F.max("empty_runs").alias("longest_empty_streak"),
        F.sum("changes").alias("total_changes"),
        F.max("started").alias("last_started"),
        F.max("gap").alias("longest_gap_s"),
        F.expr("sum(timed_changes) / sum(seconds) AS changes_per_s"),
    )
    return (
        entities.select("entity_id")
        .join(per_entity, "entity_id", "left")
        .fillna(0, ["runs", "empty_runs", "longest_empty_streak", "total_changes"])
    )


def error_bursts(error_log: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Sessionize errors by machine and error number into bursts with gaps of at most ``gap_seconds``.

    Errors in the same time slot of that length always share a burst, so they are pre-aggregated.
    The window then processes one row per slot, regardless of how many errors a machine raises.
    """
    group_keys = ["machine", "error_number"]
    errors = error_log.filter("logged_at IS NOT NULL").withColumn(
        "slot",
        F.struct(
            fold("machine_name").alias("machine"),
            "error_number",
            F.floor(to_whole_seconds("logged_at") / gap_seconds).alias("number"),
        ),
    )
    slot_window = Window.partitionBy(*(f"slot.{name}" for name in group_keys)).orderBy(
        "slot.number"
    )
    gap = F.col("first_at") - F.lag("last_at").over(slot_window)
    starts_burst = gap > F.make_dt_interval(secs=F.lit(gap_seconds))
    bursts_by_slot = (
        errors.groupBy("slot")
        .agg(F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"))
        .withColumn("starts_burst", starts_burst)
        .select("slot", F.count_if("starts_burst").over(slot_window).alias("burst"))
    )
    return (
        join_lookup(errors, bursts_by_slot, "slot")
        .groupBy(*(F.col(f"slot.{name}").alias(name) for name in group_keys), "burst")
        .agg(
            F.min(F.struct("logged_at", "error_id", "description")).alias("first"),
            F.max("logged_at").alias("last_at"),
            F.count("*").alias("error_count"),
            F.count_distinct("procedure_name").alias("procedure_count"),
        )
        .selectExpr(
            "first.error_id AS first_error_id",
            *group_keys,
            "first.logged_at AS first_at",
            "last_at",
            "error_count",
            "procedure_count",
            "first.description",
        )
    )


def _compute_lags(
    journal: DataFrame, version_log: DataFrame
) -> tuple[SkewAwareGroups, DataFrame]:
    """Return the skew-aware entity groups and their ``_lag_histogram``."""
    changes = filter_valid_changes(journal).select(
        *CHANGE_KEY_COLUMNS, to_whole_seconds("commit_ts").alias("committed")
    )
    runs = version_log.filter("version IS NOT NULL")
    runs = runs.select(
        "entity_id", "version", to_whole_seconds("started").alias("started")
    )
    sequence = changes.unionByName(runs, allowMissingColumns=True)
    entity_groups = SkewAwareGroups(
        journal.select("entity_id").union(runs.select("entity_id")), ["entity_id"]
    )
    return entity_groups, entity_groups.process(
        sequence, _lag_histogram, distinct_by=["row_key", "version"]
    )


def _lag_histogram(sequence: DataFrame, preceding: PrecedingAggregator) -> DataFrame:
    """Count ``changes`` per entity and ``lag``. The lag is null for changes that no run covers."""
    runs_first_order = [F.desc("version"), F.asc_nulls_first("row_key")]
    return (
        preceding(sequence.distinct(), runs_first_order, passed=(F.min, "started"))
        .filter("row_key IS NOT NULL")
        .groupBy("entity_id", F.expr("passed - committed AS lag"))
        .agg(F.count("*").alias("changes"))
    )


def _lag_percentiles(histogram: DataFrame, preceding: PrecedingAggregator) -> DataFrame:
    cumulative_counts = preceding(
        histogram, [F.asc_nulls_last("lag")], faster=(F.sum, "changes")
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.expr(
            f"100 * (coalesce(faster, 0) + changes) >= {percent} * covered"
        )
        return F.min(F.when(reaches_percentile, F.col("lag"))).alias(
            f"p{percent}_lag_s"
        )

    return cumulative_counts.groupBy("entity_id", "covered", "uncovered").agg(
        percentile(50), percentile(95), F.max("lag").alias("max_lag_s")
    )
