"""Command-line interface with one subcommand per job, run against a store directory."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from tidemark.errors import TidemarkError
from tidemark.functions.times import timestamp_literal, utc_now
from tidemark.plans import (
    capture,
    cleanup,
    extraction,
    lifecycle,
    loading,
    onboarding,
    publishing,
)
from tidemark.plans.bookkeeping import read_run_items
from tidemark.plans.history import apply_export, read_history
from tidemark.plans.reconciliation import reconcile_keys
from tidemark.plans.remote import extract_from_database
from tidemark.plans.replay_order import plan_replay
from tidemark.queries import all_queries
from tidemark.session import build_session
from tidemark.sources import tables
from tidemark.sources.database import SourceDatabase
from tidemark.sources.files import Folder
from tidemark.sources.store import Store
from tidemark.streaming.extraction import stream_envelopes, stream_extract
from tidemark.streaming.feeds import LATE_CHANGES, TRACKED_FEED
from tidemark.streaming.releases import RELEASED_ITEMS
from tidemark.streaming.runner import read_stream

STARTING_TABLES = (
    *tables.REGISTRY_TABLES,
    tables.JOURNAL,
    tables.VERSION_LOG,
    tables.ITEM_LOG,
)
APPENDED_TABLES = (
    tables.ERRORS,
    loading.ENVELOPE_LOG,
    TRACKED_FEED,
    LATE_CHANGES,
    RELEASED_ITEMS,
)
STORED_TABLES = {table.name: table for table in (*STARTING_TABLES, *APPENDED_TABLES)}


def _time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


_ARGUMENTS = {
    "path": {"help": "file or folder to read"},
    "folder": {"help": "new folder to write"},
    "table": {"choices": STORED_TABLES},
    "control_table": {"choices": cleanup.CONTROL_TABLES},
    "entity": {"type": int, "help": "entity id"},
    "authorities": {"type": int, "nargs": "+", "help": "authority ids"},
    "since": {"type": _time, "help": "UTC time"},
    "times": {"type": _time, "nargs": "+", "help": "UTC times"},
    "before": {"type": _time, "help": "UTC time"},
    "version": {"type": int, "help": "source version at which the copy was taken"},
    "keys": {"nargs": "+", "help": "key columns, in order"},
    "requests": {"help": "Parquet file or folder of registration requests"},
    "authority": {"type": int, "help": "authority id"},
    "connection": {
        "type": Path,
        "help": "JSON file with the JDBC url and further JDBC options",
    },
    "--authorities": {
        "type": int,
        "nargs": "+",
        "help": "authority ids (default: all)",
    },
    "--as-of": {"type": _time, "help": "UTC time (default: now)"},
}

_commands: dict[str, tuple[Callable, Sequence[str]]] = {}


def _register_command(*arg_names: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _commands[handler.__name__.lstrip("_").replace("_", "-")] = handler, arg_names
        return handler

    return register


def _read_parquet(store: Store, table: tables.Table, path: str) -> DataFrame:
    return store.spark.read.schema(table.ddl).parquet(path)


@_register_command("path")
def _load_catalog(store, path):
    """Overwrite the stored source catalog."""
    store.replace(tables.CATALOG, _read_parquet(store, tables.CATALOG, path))


@_register_command("requests")
def _initialise(store, requests):
    """Rebuild the registry from registration requests."""
    onboarding.initialise_registry(
        store, _read_parquet(store, tables.REQUESTS, requests)
    )
    return store.read(tables.ENTITIES)


@_register_command("requests")
def _onboard(store, requests):
    """Save the requested sources and register their tables."""
    return onboarding.onboard(store, _read_parquet(store, tables.REQUESTS, requests))


@_register_command("--authorities")
def _enable(store, authorities):
    """Enable change tracking for sources and their registered tables."""
    return onboarding.enable_authorities(store, authorities)


@_register_command("--authorities")
def _refresh(store, authorities):
    """Sync the flags and keys of registered tables with the catalog."""
    return onboarding.enable_entities(store, authorities)


@_register_command("authorities")
def _disable(store, authorities):
    """Disable change tracking for sources and purge their journal rows."""
    return onboarding.disable_authorities(store, authorities)


@_register_command("path")
def _load(store, path):
    """Load changes from JSON Lines files into the journal."""
    return loading.load_journal_files(store, path)


@_register_command("path")
def _ingest(store, path):
    """Load a Parquet table of XML responses into the logs."""
    return loading.ingest_envelopes(
        store, _read_parquet(store, tables.ENVELOPES, path)
    ).runs


@_register_command("--as-of")
def _extract(store, as_of):
    """Extract changes and log a run for every eligible table."""
    return extraction.extract_all(store, as_of).runs


@_register_command("entity")
def _extract_entity(store, entity):
    """Extract changes and log a run for one table."""
    return extraction.extract_entity(store, entity, must_run=True).runs


@_register_command("authority", "connection")
def _extract_database(store, authority, connection):
    """Extract changes from a live source database and log a run for each active table."""
    options = json.loads(connection.read_text())
    database = SourceDatabase(store.spark, options.pop("url"), options)
    return extract_from_database(store, authority, database)


@_register_command("path")
def _follow(store, path):
    """Extract changes from the journal files added to a folder since the last call."""
    stream_extract(
        store, read_stream(store.spark, tables.JOURNAL, path)
    ).awaitTermination()


@_register_command("path")
def _follow_envelopes(store, path):
    """Load the XML response files added to a folder since the last call."""
    stream_envelopes(
        store, read_stream(store.spark, tables.ENVELOPES, path)
    ).awaitTermination()


@_register_command("--authorities")
def _feed(store, authorities):
    """Show the pending net changes without logging them."""
    return extraction.pending_feed(store, authorities).changes


@_register_command()
def _repair(store):
    """Backfill the logs with late-arriving changes that extraction missed."""
    return extraction.repair_missed_changes(store).runs


@_register_command("entity", "path", "version", "keys")
def _reseed(store, entity, path, version, keys):
    """Reseed a table's change tracking from a full Parquet snapshot."""
    results = extraction.reseed_entity(
        store, entity, store.spark.read.parquet(path), keys, version
    )
    return results[0].runs.unionByName(results[1].runs)


@_register_command("entity", "path", "keys")
def _capture(store, entity, path, keys):
    """Capture a table's changes from a Parquet table of its full snapshots."""
    capture.capture_snapshots(store, entity, store.spark.read.parquet(path), keys)
    return capture.extract_captured(store, entity).runs


@_register_command("--as-of")
def _expire(store, as_of):
    """Delete journal rows older than the retention period."""
    return cleanup.expire_journal(store, as_of or utc_now())


@_register_command("before")
def _prune(store, before):
    """Remove old runs and their items."""
    return cleanup.prune_logs(store, before)


@_register_command("control_table")
def _truncate(store, control_table):
    """Truncate a control table unless other tables reference it."""
    result = cleanup.truncate_guarded(store, control_table)
    if not result.truncated:
        raise TidemarkError(
            f"Rows of other tables refer to {control_table}: {result.blockers}"
        )


@_register_command("table")
def _compact(store, table):
    """Compact a table into evenly sized files."""
    cleanup.compact(store, STORED_TABLES[table])


@_register_command()
def _unused(store):
    """List orphaned folders that no table references."""
    for path in store.unused_folders():
        print(path)


@_register_command("folder")
def _export_envelopes(store, folder):
    """Write the pending changes as XML documents."""
    return publishing.export_envelopes(store, folder).drop("body")


@_register_command("folder")
def _export_manifests(store, folder):
    """Write the registered keys as XML documents."""
    return publishing.export_manifests(store, folder).drop("body")


@_register_command("folder")
def _export_manifest_files(store, folder):
    """Write each source's registered keys as one XML document split across ordered text files."""
    return publishing.export_manifest_files(store, folder).drop("text")


@_register_command("folder")
def _export_audit_report(store, folder):
    """Write each key's audit trail as ordered JSON Lines."""
    return publishing.export_audit_report(store, folder)


@_register_command("path", "--as-of")
def _reseed_stale(store, path, as_of):
    """Reseed all stale tables from a Parquet table of key exports."""
    return lifecycle.reseed_stale(
        store, _read_parquet(store, tables.KEY_EXPORTS, path), as_of or utc_now()
    )


@_register_command("path", "keys")
def _history(store, path, keys):
    """Update a table's history from one Parquet export."""
    export_df = store.spark.read.parquet(path)
    apply_export(store, export_df, keys)
    return read_history(store, export_df)


@_register_command()
def _plan_replay(store):
    """Group the pending changes into batches in foreign key dependency order."""
    return plan_replay(store)


@_register_command("requests", "path", "--as-of")
def _cycle(store, requests, path, as_of):
    """Onboard, load a Parquet batch, extract, expire and retire. Use the same --as-of to restart."""
    inputs = _read_parquet(store, tables.REQUESTS, requests), _read_parquet(
        store, tables.JOURNAL, path
    )
    lifecycle.run_cycle(store, as_of or utc_now(), *inputs)
    return lifecycle.tracking_status(store)


@_register_command("path", "times")
def _lifecycle(store, path, times):
    """Poll a folder's journal at the given times, using its requests and key exports. Restartable."""
    input_tables = (tables.REQUESTS, tables.JOURNAL, tables.KEY_EXPORTS)
    lifecycle.run_lifecycle(
        store, *(table.read(store.spark, path) for table in input_tables), times
    )
    return lifecycle.tracking_status(store)


@_register_command("path")
def _reconcile(store, path):
    """Find the inserts and deletes that consumers are missing, using a Parquet table of key exports."""
    return reconcile_keys(store, _read_parquet(store, tables.KEY_EXPORTS, path))


@_register_command("since", "before")
def _items(store, since, before):
    """Show the items of the runs that started in the given time range."""
    runs = store.read(tables.VERSION_LOG)
    runs_in_range = runs.filter(
        (runs.started >= timestamp_literal(since))
        & (runs.started < timestamp_literal(before))
    )
    return read_run_items(store, runs_in_range, "started")


@_register_command()
def _status(store):
    """Show the tracking status of each registered table."""
    return lifecycle.tracking_status(store)


@_register_command("table")
def _show(store, table):
    """Show a stored table."""
    return store.read(STORED_TABLES[table])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Change tracking on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new folder as Parquet"
    )

    for name, (handler, arg_names) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[output_parser]
        )
        subparser.add_argument("--store", required=True, help="the store's folder")
        subparser.add_argument(
            "--input", help="folder of Parquet tables to start the store from"
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query.", parents=[output_parser]
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument("--input", required=True, help="folder of Parquet tables")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    command, input_path, output_path = (
        options.pop(name) for name in ("command", "input", "output")
    )
    spark = build_session()
    try:
        if command == "query":
            result = all_queries()[options["name"]](spark, input_path)
        else:
            store = Store(spark, options.pop("store"))
            if input_path:
                input_folder = Folder(spark, input_path)
                store.adopt(
                    input_path,
                    *(t for t in STARTING_TABLES if input_folder.has(t.file_name)),
                )
            result = _commands[command][0](store, **options)
    except TidemarkError as error:
        print(error, file=sys.stderr)
        return 1
    if result is not None and output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(truncate=60)
    return 0
