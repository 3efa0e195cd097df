"""A directory of Parquet tables with atomic multi-table commits.

Every table is partitioned by ``BATCH_COLUMN``, the ID of the write that added a row. A small commit
file records each table's committed batches, and writes become visible to readers only when the next
commit file is published. Files are never overwritten or deleted, so a failed job leaves the
previous state intact and in-flight reads stay valid.
"""

import json
import threading
from collections.abc import Callable, Collection, Container, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import ConcurrentWriteError
from tidemark.sources.files import Folder
from tidemark.sources.tables import ADOPTED_BATCH, BATCH_COLUMN, Table


@dataclass(frozen=True)
class CallerContext:
    """The user, machine and time to attribute jobs to, overriding those of the current process."""

    user: str
    machine: str
    at: datetime | None = None


class Store:
    """A handle to the store at ``root``. Concurrent jobs each need their own instance."""

    def __init__(
        self, spark: SparkSession, root: str, caller: CallerContext | None = None
    ):
        self.spark = spark
        self.caller = caller
        self.root = str(root).rstrip("/")
        self.in_transaction = False
        # Guards ID allocation: held from reading the max ID until the new rows are appended.
        self.numbering = threading.Lock()
        self._commits = Folder(spark, f"{self.root}/commits")
        self._number, self._state = 0, {}

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit writes atomically when the outermost block exits, or roll back if it raises."""
        if self.in_transaction:
            yield
            return
        committed = self._current()
        self._state, self.in_transaction = dict(committed), True
        try:
            yield
            if self._state != committed:
                self._publish()
            committed = self._state
        finally:
            self._state, self.in_transaction = committed, False

    def position(self, name: str, default=None):
        """Return a job's progress as last recorded by ``set_position``."""
        return self._current().get(name, default)

    def set_position(self, name: str, value) -> None:
        """Record a job's progress in the same commit as the corresponding rows."""
        with self.transaction():
            self._state[name] = value

    def adopt(self, folder: str, *tables: Table) -> None:
        """Register missing tables from an input directory without copying their data."""
        with self.transaction():
            for table in tables:
                self.adopt_files(table.path_in(folder), table)

    def adopt_files(self, path: str, table: Table) -> None:
        """Register the Parquet files at ``path`` as a table, unless it already exists."""
        if "batches" not in self._entry(table.name):
            self._record(
                table,
                [ADOPTED_BATCH],
                input=Folder(self.spark, path).full_path(),
                highest={},
            )

    def batches(self, table: Table) -> list[int]:
        """Return the table's batch IDs in order. Batches never gain rows and IDs are not reused."""
        return _batch_numbers(self._entry(table.name))

    def is_blank(self, table: Table) -> bool:
        """Return whether the table has no files, without triggering a Spark job."""
        return not self.batches(table)

    def read(self, table: Table) -> DataFrame:
        """Read the current rows with their partition columns. An unwritten table is empty."""
        return self.read_batches(table).drop(BATCH_COLUMN)

    def read_batches(
        self, table: Table, batches: Container[int] | None = None
    ) -> DataFrame:
        """Like ``read``, but include ``BATCH_COLUMN``. Unselected batches skip file listing."""
        entry = self._entry(table.name)
        batch_ids = [
            n for n in _batch_numbers(entry) if batches is None or n in batches
        ]
        partitions = self._places(table.name, batch_ids, entry.get("dropped", []))
        df = table.scan(self._folder(table.name), partitions)
        if ADOPTED_BATCH not in batch_ids:
            return df
        adopted_df = table.with_folders(
            self.spark.read.schema(table.ddl).parquet(entry["input"])
        )
        return adopted_df.withColumn(BATCH_COLUMN, F.lit(ADOPTED_BATCH)).unionByName(df)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as stored.

        Declared columns missing from ``df`` are filled with nulls. Extra columns apply to this
        write only: they are included in the result but are not part of the table schema.
        """
        df, id_stats = table.conform(df), Observation()
        with self.transaction():
            max_ids = {
                column: self.highest_id(table, column) for column in table.id_columns
            }
            # Skip batch IDs already claimed by a failed job or another writer.
            candidate_ids = count(
                self._entry(table.name).get("written", ADOPTED_BATCH) + 1
            )
            batch_id = next(
                n for n in candidate_ids if self._folder(table.name, n).claim()
            )
            observed_df = df.observe(id_stats, *_max_id_exprs(table)) if max_ids else df
            table.write(observed_df, self._folder(table.name, batch_id))
            max_ids = {
                name: max(value, id_stats.get[name]) for name, value in max_ids.items()
            }
            self._record(
                table,
                [*self.batches(table), batch_id],
                written=batch_id,
                highest=max_ids,
            )
        return table.scan(self._folder(table.name), [batch_id], df.schema).drop(
            BATCH_COLUMN
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        with self.transaction():
            self.clear(table)
            return self.append(table, df)

    def rewrite(
        self,
        table: Table,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``partitions`` (see ``Table.place``) using ``transform``. No others are read."""
        if not (batch_ids := {int(path.split("/")[0]) for path in partitions}):
            return
        with self.transaction():
            affected_df = self.read_batches(table, batch_ids).filter(
                table.place().isin(*partitions)
            )
            self.append(table, transform(affected_df.drop(BATCH_COLUMN)))
            dropped = [*self._entry(table.name).get("dropped", []), *partitions]
            empty_batches = {
                n for n in batch_ids if not self._places(table.name, [n], dropped)
            }
            dropped = [
                path for path in dropped if int(path.split("/")[0]) not in empty_batches
            ]
            self._record(
                table, sorted({*self.batches(table)} - empty_batches), dropped=dropped
            )

    def clear(self, table: Table, restart_ids: bool = False) -> None:
        """Truncate a table, keeping its schema. By default, its IDs are not reused."""
        id_columns = () if restart_ids else table.id_columns
        max_ids = {column: self.highest_id(table, column) for column in id_columns}
        self._record(table, [], dropped=[], highest=max_ids)

    def highest_id(self, table: Table, column: str) -> int:
        """Return an ID column's high-water mark (at least 0). Only adopted input is scanned."""
        if not self._entry(table.name).get("highest") and (
            batch_ids := self.batches(table)
        ):
            max_ids = self.read(table).agg(*_max_id_exprs(table)).first()
            self._record(table, batch_ids, highest=max_ids.asDict())
        return self._entry(table.name).get("highest", {}).get(column, 0)

    def reserve_ids(self, table: Table, column: str, max_id: int) -> None:
        """Prevent IDs up to ``max_id`` from being assigned, e.g. those referenced elsewhere."""
        max_ids = {name: self.highest_id(table, name) for name in table.id_columns}
        max_ids[column] = max(max_ids[column], max_id)
        self._record(table, self.batches(table), highest=max_ids)

    def unused_folders(self) -> Iterator[str]:
        """Yield unreferenced directories. They are safe to delete while no job is running."""
        for name in Folder(self.spark, f"{self.root}/tables").names():
            entry = self._entry(name)
            on_disk = {
                int(child.removeprefix(f"{BATCH_COLUMN}="))
                for child in self._folder(name).names()
            }
            for partition in [
                *sorted(on_disk - {*_batch_numbers(entry)}),
                *entry.get("dropped", []),
            ]:
                if (folder := self._folder(name, partition)).has("."):
                    yield folder.path

    def _folder(self, name: str, partition: int | str | None = None) -> Folder:
        path = f"{self.root}/tables/{name}"
        return Folder(
            self.spark, f"{path}/{BATCH_COLUMN}={partition}" if partition else path
        )

    def _entry(self, name: str) -> dict:
        return self.position(f"table/{name}", {})

    def _record(self, table: Table, batch_ids: list[int], **metadata) -> None:
        """Update table metadata, storing batch IDs as ranges so appends don't grow the commit."""
        runs = (
            list(run) for _, run in groupby(enumerate(batch_ids), lambda x: x[1] - x[0])
        )
        metadata["batches"] = [[run[0][1], run[-1][1]] for run in runs]
        self.set_position(f"table/{table.name}", self._entry(table.name) | metadata)

    def _places(self, name: str, batch_ids: list[int], dropped: list[str]) -> list[str]:
        """Return paths for non-adopted batches: the whole batch, or its remaining partitions."""
        partial_batches, partitions = {
            path.split("/")[0] for path in dropped if "/" in path
        }, []
        for batch in (
            str(batch_id) for batch_id in batch_ids if batch_id != ADOPTED_BATCH
        ):
            subdirs = (
                self._folder(name, batch).names() if batch in partial_batches else [""]
            )
            partitions += [f"{batch}/{subdir}".rstrip("/") for subdir in subdirs]
        return [path for path in partitions if path not in dropped]

    def _current(self) -> dict:
        """Return the latest state, using exponential search to avoid listing earlier commits."""
        latest = self._number
        step = int(not self.in_transaction)
        while step:
            found = self._commits.has(_commit_file_name(latest + step))
            latest, step = (latest + step, 2 * step) if found else (latest, step // 2)
        if latest > self._number:
            self._state = json.loads(self._commits.read_text(_commit_file_name(latest)))
            self._number = latest
        return self._state

    def _publish(self) -> None:
        try:
            self._commits.publish_text(
                _commit_file_name(self._number + 1), json.dumps(self._state)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another job has written to {self.root}."
            ) from error
        self._number += 1


def collect_partition_paths(df: DataFrame) -> set[str]:
    """Collect the distinct partition paths from the column produced by ``Table.place``."""
    return {row.place for row in df.select("place").distinct().collect()}


def _batch_numbers(entry: dict) -> list[int]:
    return [
        n for first, last in entry.get("batches", []) for n in range(first, last + 1)
    ]


def _commit_file_name(commit_number: int) -> str:
    return f"{commit_number:012d}.json"


def _max_id_exprs(table: Table) -> list[Column]:
    return [F.expr(f"greatest(max({name}), 0) AS {name}") for name in table.id_columns]
