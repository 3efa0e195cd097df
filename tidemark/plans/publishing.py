"""Downstream outputs: XML documents, audit reports, key sketches and the duration model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import JSON_TIMESTAMP_OPTIONS, timestamp_literal, utc_now
from tidemark.functions.xml import build_element
from tidemark.operators.changes import KEY_COLUMNS
from tidemark.operators.envelopes import CHANGES_PER_ENVELOPE, encode_envelopes
from tidemark.operators.manifests import (
    ROOT,
    encode_manifests,
    manifest_parts,
    parse_manifests,
)
from tidemark.operators.parts import PART_BYTES
from tidemark.operators.tracking import filter_pending
from tidemark.plans.bookkeeping import committed_items, job
from tidemark.reports.durations import fit_duration_model, score_durations
from tidemark.reports.estimates import daily_key_sketches
from tidemark.reports.trails import audit_trail_parts
from tidemark.sources.ordered_text import write_ordered_lines
from tidemark.sources.scratch import materialize
from tidemark.sources.store import Store
from tidemark.sources.tables import ENTITIES, ENTITY_KEYS, JOURNAL, VERSION_LOG, Table

KEY_SKETCHES = Table(
    "key_sketches",
    "authority_id bigint, commit_date date, max_version bigint, sketch binary",
)
DURATION_MODEL = Table(
    "duration_model", "intercept double, slope double, training_runs bigint"
)

_TRAIL_LINE_DDL = (
    "entity_id bigint, row_key string, part_no bigint, start bigint, entries bigint, "
    "first_reported timestamp_ntz, text string"
)


def export_envelopes(
    store: Store,
    folder: str,
    processed_at: datetime | None = None,
    chunk_size: int = CHANGES_PER_ENVELOPE,
) -> DataFrame:
    """Write the pending changes of active entities as envelopes to a new folder.

    Watermarks are not advanced.
    """
    pending_changes = filter_pending(store.read(JOURNAL), store.read(VERSION_LOG))
    active_entities = store.read(ENTITIES).filter("active")
    return materialize(
        encode_envelopes(
            pending_changes, active_entities, processed_at or utc_now(), chunk_size
        ),
        folder,
    )


def export_manifests(store: Store, folder: str) -> DataFrame:
    """Write each authority's registered primary keys as one manifest to a new folder."""
    return materialize(
        encode_manifests(store.read(ENTITIES), store.read(ENTITY_KEYS)), folder
    )


def export_manifest_files(
    store: Store, folder: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Write each authority's manifest, of any size, as text files; return its ``manifest_parts``.

    The files in each ``authority_id=N`` partition of the new folder concatenate to one XML
    document. Each line between the root tags is one part, so ``read_manifest_files`` can read them
    in parallel.
    """
    parts = materialize(
        manifest_parts(store.read(ENTITIES), store.read(ENTITY_KEYS), part_bytes)
    )
    root_tags = parts.filter("part_no = 1").selectExpr(
        "authority_id",
        "part_no",
        f"stack(2, 0, '<{ROOT}>', 2, '</{ROOT}>') AS (section, text)",
    )
    lines = root_tags.union(parts.selectExpr("authority_id", "part_no", "1", "text"))
    write_ordered_lines(
        lines, folder, F.col("text"), ["section", "part_no"], by=["authority_id"]
    )
    return parts


def read_manifest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``export_manifest_files`` output as one row per key column, with its ``ordinal``.

    A malformed line fails the job.
    """
    lines = spark.read.text(str(folder), recursiveFileLookup=True)
    authority_id = F.regexp_extract(
        "_metadata.file_path", r"/authority_id=(-?\d+)/[^/]*$", 1
    )
    entities = lines.filter(~F.col("value").isin(f"<{ROOT}>", f"</{ROOT}>")).select(
        authority_id.cast("bigint").alias("authority_id"),
        F.explode(F.split("value", "(?<=</entity>)(?=.)")).alias("entity"),
    )
    parsed_df = parse_manifests(
        entities.withColumn("key_manifest", build_element(ROOT, F.col("entity")))
    )
    parse_error = F.raise_error(
        F.concat(F.lit("Malformed manifest element: "), "entity")
    )
    exploded_df = parsed_df.select(
        "authority_id", F.posexplode(F.coalesce("key_columns", parse_error))
    )
    return exploded_df.select(
        "authority_id", (F.col("pos") + 1).alias("ordinal"), "col.*"
    )


def export_audit_report(
    store: Store, folder: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Write every key's audit trail to a new folder as one sorted report and read it back.

    Each line is one of the ``audit_trail_parts`` as JSON, ordered by entity, key and part.
    """
    parts = audit_trail_parts(committed_items(store, "started"), part_bytes)
    json_line = F.to_json(F.struct(*parts.columns), JSON_TIMESTAMP_OPTIONS)
    write_ordered_lines(parts, folder, json_line, [*KEY_COLUMNS, "part_no"])
    reader = store.spark.read.schema(_TRAIL_LINE_DDL).options(
        mode="FAILFAST", **JSON_TIMESTAMP_OPTIONS
    )
    return reader.json(str(folder))


@job
def update_key_sketches(store: Store) -> DataFrame:
    """Merge the journal into the stored daily HLL sketches, which are kept past journal retention.

    Adding a key to a sketch is idempotent, so runs can safely process overlapping data.
    """
    sketches = daily_key_sketches(store.read(JOURNAL), store.read(ENTITIES))
    if not store.is_blank(KEY_SKETCHES):
        daily_groups = sketches.unionByName(store.read(KEY_SKETCHES)).groupBy(
            "authority_id", "commit_date"
        )
        sketches = daily_groups.agg(
            F.max("max_version").alias("max_version"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    return store.replace(KEY_SKETCHES, sketches)


@job
def train_duration_model(store: Store, before: datetime) -> DataFrame:
    """Fit the duration model on the runs started earlier than ``before``, and store it."""
    training_runs = store.read(VERSION_LOG).filter(
        F.col("started") < timestamp_literal(before)
    )
    return store.replace(DURATION_MODEL, fit_duration_model(training_runs))


def score_runs(store: Store, since: datetime) -> DataFrame:
    """Score the runs started at or after ``since`` with the stored duration model."""
    recent_runs = store.read(VERSION_LOG).filter(
        F.col("started") >= timestamp_literal(since)
    )
    return score_durations(recent_runs, store.read(DURATION_MODEL).first())
