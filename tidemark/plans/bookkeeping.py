"""What every job shares: the all-or-nothing frame, the error table and the two extraction logs."""

import functools
import logging
import time
import traceback
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.errors import DuplicateKeyError, Problem, RefusedError
from tidemark.functions.times import timestamp_literal, utc_now
from tidemark.operators.changes import summarize_changes
from tidemark.operators.merge import DUPLICATE_KEY_MESSAGE
from tidemark.operators.numbering import assign_ids, assign_group_ids
from tidemark.operators.quarantine import build_error_records
from tidemark.operators.retention import reported_versions, with_reported
from tidemark.operators.skew import join_lookup
from tidemark.operators.tracking import logged_items
from tidemark.sources.lookups import compute_id_ranges, in_ranges
from tidemark.sources.scratch import materialize
from tidemark.sources.store import Store
from tidemark.sources.tables import (
    ERRORS,
    ITEM_LOG,
    JOURNAL,
    OWED_CHANGES,
    PRUNED_RANGES,
    RUN_RANGE,
    RUN_RANGE_BITS,
    VERSION_LOG,
)

_log = logging.getLogger(__name__)

_ITEM_KEYS = ("run_id", "row_key")


@contextmanager
def all_or_nothing(store: Store, operator: str) -> Iterator[None]:
    """A transaction whose failure is recorded in the error table, and then raised."""
    try:
        with store.transaction():
            yield
    except Exception as error:
        if not store.in_transaction:
            _record_failure(store, operator, error)
        if isinstance(error, PySparkException) and DUPLICATE_KEY_MESSAGE in str(error):
            raise DuplicateKeyError(str(error)) from error
        raise


def job(function: Callable) -> Callable:
    """Make a function of a store run ``all_or_nothing``."""

    @functools.wraps(function)
    def run(store: Store, *arguments, **options):
        with all_or_nothing(store, function.__name__):
            return function(store, *arguments, **options)

    return run


def append_errors(store: Store, records: DataFrame) -> DataFrame:
    """Give error records their ids and the store's caller, append them, and return them."""
    if caller := store.caller:
        stamp = {"user_name": F.lit(caller.user), "machine_name": F.lit(caller.machine)}
        records = records.withColumns(
            stamp | {"logged_at": timestamp_literal(caller.at or utc_now())}
        )
    # The partition that a record comes from keeps a flood of equal ones from meeting in one task.
    spread = records.withColumn("origin", F.spark_partition_id())
    with store.numbering:
        highest_id = store.highest_id(ERRORS, "error_id")
        numbered = assign_ids(spread, "error_id", highest_id, ["origin", "payload"])
        return store.append(ERRORS, numbered.drop("origin"))


def log_errors(store: Store, flagged: DataFrame, operator: str) -> DataFrame:
    """Append an error record for each row that has an ``error_number``; return them as stored."""
    return append_errors(store, build_error_records(flagged, operator))


def log_error(store: Store, error_number: int, operator: str, **details) -> None:
    """Append one error record, whose payload holds ``details``."""
    log_errors(
        store, _single_row_df(store, error_number=error_number, **details), operator
    )


def log_new_errors(store: Store, flagged: DataFrame, operator: str) -> DataFrame:
    """Like ``log_errors``, but skip the rows that an earlier run of ``operator`` has reported."""
    records = build_error_records(flagged, operator)
    if not store.is_blank(ERRORS) and not (records := materialize(records)).isEmpty():
        identity = F.expr("unhex(sha2(concat(error_number, payload), 256)) AS identity")
        earlier = store.read(ERRORS).filter(F.col("procedure_name") == operator)
        reported = earlier.select(identity).distinct()
        records = join_lookup(
            records.select("*", identity), reported, "identity", "left_anti"
        )
    return append_errors(store, records.drop("identity"))


@dataclass(frozen=True)
class Extraction:
    """The run rows and the items that one job added to the logs, as stored."""

    runs: DataFrame
    items: DataFrame


def max_run_id(store: Store) -> int:
    """The highest run id in either log, so that no new run adopts items whose run row was lost."""
    return max(store.highest_id(table, "run_id") for table in (VERSION_LOG, ITEM_LOG))


def with_run_ids(store: Store, rows: DataFrame, key: str = "entity_id") -> DataFrame:
    """Add a new ``run_id`` to each row, which ``key`` identifies."""
    return assign_ids(rows, "run_id", max_run_id(store), [key])


def append_item_log(
    store: Store, items: DataFrame, keys: Sequence[str] = _ITEM_KEYS
) -> DataFrame:
    """Number items, which ``keys`` identify, and add them to the item log."""
    highest_id = store.highest_id(ITEM_LOG, "item_id")
    numbered = assign_group_ids(items, "item_id", highest_id, keys)
    return store.append(ITEM_LOG, numbered).drop(RUN_RANGE.name)


def append_version_log(
    store: Store, summaries: DataFrame, started: datetime, duration_s: int
) -> DataFrame:
    """Add run rows to the version log, which moves the marks and makes the runs' items visible."""
    timing = {"started": timestamp_literal(started), "duration_s": F.lit(duration_s)}
    return store.append(VERSION_LOG, summaries.withColumns(timing))


def log_runs(
    store: Store,
    runs: DataFrame,
    items: DataFrame,
    started: datetime | None = None,
    version_if_empty: Column | int | None = None,
    keys: Sequence[str] = _ITEM_KEYS,
) -> Extraction:
    """Store ``items`` and then one row for each of ``runs``, even for those without items.

    Versions and counts are taken from the stored items, so the two logs cannot disagree. ``keys``
    identify an item; if the items were netted by them, numbering takes no further shuffle.
    """
    started, begun = started or utc_now(), time.time()
    with store.transaction():
        stored = append_item_log(store, items, keys)
        summaries = summarize_changes(stored, ["run_id"], groups=runs)
        summaries = summaries.withColumn(
            "version", F.coalesce("version", F.lit(version_if_empty))
        )
        duration_s = int(time.time()) - int(begun)
        return Extraction(
            append_version_log(store, summaries, started, duration_s), stored
        )


def log_single_run(
    store: Store,
    entity_id: int,
    items: DataFrame,
    mark_before: int | None = None,
    version_if_empty: int | None = None,
) -> Extraction:
    """Store ``items`` as one run of an entity."""
    run_id = max_run_id(store) + 1
    run = _single_row_df(
        store, run_id=run_id, entity_id=entity_id, mark_before=mark_before
    )
    items = items.withColumn("run_id", F.lit(run_id))
    return log_runs(
        store, run, items, version_if_empty=version_if_empty, keys=["row_key"]
    )


def committed_items(store: Store, *run_columns: str) -> DataFrame:
    """What consumers read: the items that have a run row, with its entity and ``run_columns``."""
    items = store.read(ITEM_LOG).drop(RUN_RANGE.name)
    return logged_items(items, store.read(VERSION_LOG), *run_columns)


def read_run_items(store: Store, runs: DataFrame, *run_columns: str) -> DataFrame:
    """The ``committed_items`` of some rows of the version log, read from their folders only."""
    items = (
        store.read(ITEM_LOG)
        .filter(run_pruning_filter(store, runs))
        .drop(RUN_RANGE.name)
    )
    return logged_items(items, runs, *run_columns)


def run_pruning_filter(store: Store, runs: DataFrame) -> Column:
    """A literal condition that all items of these runs meet, by which a scan skips the others."""
    ranges = compute_id_ranges(runs, "run_id", store.highest_id(VERSION_LOG, "run_id"))
    folders = {
        (first >> RUN_RANGE_BITS, last >> RUN_RANGE_BITS) for first, last in ranges
    }
    return in_ranges(RUN_RANGE.name, sorted(folders)) & in_ranges("run_id", ranges)


def changes_with_reported_flag(
    store: Store, items: DataFrame | None = None
) -> DataFrame:
    """The journal's changes, each with whether pruned items or these have ``reported`` it.

    By default they are all committed items.
    """
    journal, pruned, owed = (
        store.read(table) for table in (JOURNAL, PRUNED_RANGES, OWED_CHANGES)
    )
    items = committed_items(store) if items is None else items
    return with_reported(journal, reported_versions(journal, items, pruned, owed))


def _single_row_df(store: Store, **values) -> DataFrame:
    columns = (F.lit(value).alias(name) for name, value in values.items())
    return store.spark.range(1, numPartitions=1).select(*columns)


def _record_failure(store: Store, operator: str, error: Exception) -> None:
    """Log an exception, with the last line of the library that it passed through."""
    try:
        *_, (module, line) = (
            (frame.f_globals["__name__"], line)
            for frame, line in traceback.walk_tb(error.__traceback__)
            if frame.f_globals.get("__name__", "").startswith("tidemark.")
        )
        problem = (
            error.problem if isinstance(error, RefusedError) else Problem.JOB_FAILED
        )
        details = {
            "exception": type(error).__name__,
            "message": str(error),
            "module": module,
        }
        record = build_error_records(
            _single_row_df(store, error_number=problem.number, **details), operator
        )
        append_errors(store, record.withColumn("line_number", F.lit(line)))
    except Exception:
        _log.exception("Could not record the failure of %s", operator)
