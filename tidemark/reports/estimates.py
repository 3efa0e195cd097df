"""Approximate statistics that use small, mergeable sketches to avoid shuffling every key."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import seconds_between
from tidemark.operators.changes import KEY_COLUMNS, filter_valid_changes
from tidemark.operators.tracking import with_authority
from tidemark.sources.scratch import materialize

# HyperLogLog sizes. 2**12 registers take 4 KB for a standard error of 1.6%; 2**14 give 0.8%.
DAILY_SKETCH_BITS = 12
SCREENING_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

_BUCKETS_PER_HEAVY_KEY = 16


def daily_key_sketches(journal: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the max version and a ``sketch`` of changed keys per authority and commit date."""
    return (
        with_authority(filter_valid_changes(journal), entities)
        .select(
            "authority_id",
            F.to_date("commit_ts").alias("commit_date"),
            "version",
            F.xxhash64(*KEY_COLUMNS).alias("key"),
        )
        .groupBy("authority_id", "commit_date")
        .agg(
            F.max("version").alias("max_version"),
            F.hll_sketch_agg("key", DAILY_SKETCH_BITS).alias("sketch"),
        )
    )


def cumulative_changed_keys(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct changed keys using only the daily sketches."""
    cumulative_window = Window.partitionBy("authority_id").orderBy("commit_date")
    return sketches.select(
        "authority_id",
        "commit_date",
        "max_version",
        F.hll_sketch_estimate("sketch").alias("day_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "keys_to_date"
        ),
    )


def approx_profile_keys(
    df: DataFrame, candidate_keys: Sequence[Sequence[str]], by: Sequence[str] = ()
) -> DataFrame:
    """Profile candidate keys in one scan: exact row and null counts, approximate distinct counts."""

    def build_profile(columns: Sequence[str]) -> Column:
        all_non_null = reduce(and_, (F.col(name).isNotNull() for name in columns))
        sketch = F.hll_sketch_agg(
            F.when(all_non_null, F.xxhash64(*columns)), SCREENING_SKETCH_BITS
        )
        return F.struct(
            F.lit(",".join(columns)).alias("candidate"),
            F.count("*").alias("row_count"),
            F.count_if(~all_non_null).alias("null_key_rows"),
            F.hll_sketch_estimate(sketch).alias("distinct_keys"),
        )

    profiles = df.groupBy(*by).agg(
        F.array(*map(build_profile, candidate_keys)).alias("profiles")
    )
    return profiles.select(*by, F.inline("profiles"))


def landing_delay(journal: DataFrame, entities: DataFrame) -> DataFrame:
    """Return max and approximate percentile commit-to-landing delays per authority, in seconds."""
    percentiles = (50, 95, 99)
    delays = with_authority(journal, entities).select(
        "authority_id", seconds_between("commit_ts", "landed_ts").alias("delay")
    )
    quantiles = F.percentile_approx(
        "delay", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return delays.groupBy("authority_id").agg(
        F.count("*").alias("row_count"),
        F.max("delay").alias("max_s"),
        *(quantiles[index].alias(f"p{p}_s") for index, p in enumerate(percentiles)),
    )


def find_heavy_keys(journal: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return heavy hitters: keys with over ``1 / one_in`` of the journal rows that have a key.

    The first scan counts rows in a fixed number of hash buckets. A heavy key always puts its bucket
    over the threshold, so the second scan only needs to count keys in the few heavy buckets.
    """
    bucket = F.pmod(F.xxhash64(*KEY_COLUMNS), _BUCKETS_PER_HEAVY_KEY * one_in)
    bucketed_rows = journal.filter("row_key IS NOT NULL").withColumn("bucket", bucket)
    bucket_counts = materialize(bucketed_rows.groupBy("bucket").count())
    threshold = (bucket_counts.agg(F.sum("count")).first()[0] or 0) // one_in
    heavy_buckets = bucket_counts.filter(F.col("count") > threshold)
    return (
        # Safe to broadcast: fewer than ``one_in`` buckets can be heavy, regardless of journal size.
        bucketed_rows.join(F.broadcast(heavy_buckets), "bucket", "left_semi")
        .groupBy(*KEY_COLUMNS)
        .agg(F.count("*").alias("estimated_rows"))
        .filter(F.col("estimated_rows") > threshold)
    )
