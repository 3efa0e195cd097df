"""Table definitions for the registry, the journal, the logs and their inputs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import task_rows
from tidemark.sources.buckets import is_bucketed, read_buckets, write_buckets
from tidemark.sources.files import Folder

BATCH_COLUMN = "store_batch"
# Batch ID reserved for input files, which are read in place and have no partition directories.
ADOPTED_BATCH = 0
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionColumn(NamedTuple):
    """A partition column derived from a SQL expression."""

    name: str
    data_type: str
    expression: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and file layout.

    ``id_columns`` hold IDs that must never be reused. ``sorted_by`` sorts the rows within each
    file, so that filters on these columns skip row groups. ``looked_up_by`` does the same for a
    point lookup column and also adds a Bloom filter. A table that is only ever replaced may instead
    be ``bucketed_by`` its key, so that joins never shuffle it.
    """

    name: str
    ddl: str
    id_columns: tuple[str, ...] = ()
    folders: tuple[PartitionColumn, ...] = ()
    sorted_by: tuple[str, ...] = ()
    looked_up_by: str | None = None
    bucketed_by: tuple[str, ...] = ()

    @classmethod
    def like(cls, name: str, df: DataFrame, bucketed_by: Sequence[str] = ()) -> "Table":
        """Define a table with the schema of ``df``."""
        return cls(name, df.schema.toNullable().toDDL(), bucketed_by=tuple(bucketed_by))

    @cached_property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType.fromDDL(self.ddl)

    @property
    def folder_names(self) -> list[str]:
        """The partition column names."""
        return [column.name for column in self.folders]

    @property
    def order(self) -> list[str]:
        """The sort columns, starting with the partition columns."""
        return [
            name
            for name in (*self.folder_names, self.looked_up_by, *self.sorted_by)
            if name
        ]

    def with_folders(self, df: DataFrame) -> DataFrame:
        """Add the derived partition columns."""
        derived = {
            name: F.expr(f"CAST({expr} AS {dtype})")
            for name, dtype, expr in self.folders
        }
        return df.withColumns(derived) if derived else df

    def by_folder(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid writing one file per task and partition.

        Spark splits large partitions across tasks and coalesces small ones.
        """
        return self.with_folders(df).hint("rebalance", *self.folder_names)

    def in_ranges(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Range-partition by the sort columns, at about ``spark.tidemark.taskRows`` rows per task.

        As with ``by_folder``, each task writes to few directories. Rows with equal sort columns and
        ``extra_keys`` are also co-located, so deduplication needs no additional shuffle.
        """
        num_partitions = max(1, math.ceil(df.count() / task_rows(df.sparkSession)))
        return self.with_folders(df).repartitionByRange(
            num_partitions, *self.order, *extra_keys
        )

    def place(self) -> Column:
        """Return the path of each row's rewrite unit: a batch or a top-level partition of it."""
        parts = [F.col(BATCH_COLUMN).cast("string")]
        for name in self.folder_names[:1]:
            parts += [
                F.lit(f"/{name}="),
                F.nvl(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
            ]
        return (
            F.when(F.col(BATCH_COLUMN) == ADOPTED_BATCH, parts[0])
            .otherwise(F.concat(*parts))
            .alias("place")
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the schema, filling missing columns with null and placing extras last."""
        table_columns = {*self.schema.names, *self.folder_names}
        extra_fields = [
            f for f in df.schema.toNullable() if f.name not in table_columns
        ]
        return df.to(StructType([*self.schema, *extra_fields]))

    def write(self, df: DataFrame, folder: Folder) -> None:
        """Append ``df`` to a directory using the table's file layout."""
        if self.bucketed_by:
            return write_buckets(df, folder, self.bucketed_by)
        if self.order:
            df = self.with_folders(df).sortWithinPartitions(*self.order)
        # The store's commit marks a directory as complete, so the _SUCCESS marker is not needed.
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        if self.looked_up_by:
            writer.option(f"parquet.bloom.filter.enabled#{self.looked_up_by}", True)
            writer.option("parquet.bloom.filter.adaptive.enabled", True)
        writer.parquet(folder.path, "append", self.folder_names)

    def scan(
        self,
        folder: Folder,
        partitions: Sequence[int | str],
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the given partitions, including the partition columns and ``BATCH_COLUMN``."""
        partition_fields = (
            f"{name} {data_type}" for name, data_type, _ in self.folders
        )
        data_ddl = schema.toDDL() if schema else self.ddl
        ddl = ", ".join([data_ddl, *partition_fields, f"{BATCH_COLUMN} bigint"])
        paths = [
            f"{folder.path}/{BATCH_COLUMN}={partition}" for partition in partitions
        ]
        if not paths:
            return Table(self.name, ddl).no_rows(folder.spark)
        first_dir = Folder(folder.spark, paths[0])
        if self.bucketed_by and len(paths) == 1 and is_bucketed(first_dir):
            return read_buckets(first_dir, data_ddl).withColumn(
                BATCH_COLUMN, F.lit(partitions[0]).cast("bigint")
            )
        return (
            folder.spark.read.schema(ddl)
            .option("basePath", folder.path)
            .parquet(*paths)
        )

    def no_rows(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
        return spark.sql(
            f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{self.ddl}>>)) LIMIT 0"
        )

    @property
    def file_name(self) -> str:
        """The name of the table's file or subdirectory in an input directory."""
        return f"{self.name}.parquet"

    def path_in(self, folder: str) -> str:
        """Return the table's path within an input directory."""
        return f"{str(folder).rstrip('/')}/{self.file_name}"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table from an input directory. Columns missing from its files are null."""
        return spark.read.schema(self.ddl).parquet(self.path_in(folder))


# Adjacent IDs share a partition. A small deployment thus has few files, while a large one has many
# partitions, of which a source needs at most one per table.
_BUCKET_BITS, _BUCKETS = 10, 256
ENTITY_BUCKET = PartitionColumn(
    "entity_bucket", "int", f"pmod(shiftright(entity_id, {_BUCKET_BITS}), {_BUCKETS})"
)
RUN_RANGE_BITS = 16
RUN_RANGE = PartitionColumn(
    "run_range", "bigint", f"shiftright(run_id, {RUN_RANGE_BITS})"
)


def entity_bucket(entity_id: int) -> int:
    """Return the ``ENTITY_BUCKET`` value for an entity."""
    return (entity_id >> _BUCKET_BITS) % _BUCKETS


AUTHORITIES = Table(
    "authorities",
    "authority_id bigint, name string, database_name string, server_name string, "
    "endpoint string, broker string, retention_hours int, active boolean",
    id_columns=("authority_id",),
)
ENTITIES = Table(
    "entities",
    "entity_id bigint, authority_id bigint, schema_name string, name string, active boolean, "
    "min_valid_version bigint",
    id_columns=("entity_id",),
)
ENTITY_KEYS = Table(
    "entity_keys",
    "entity_key_id bigint, entity_id bigint, column_name string",
    id_columns=("entity_key_id",),
)
CATALOG = Table(
    "source_tables",
    "server_name string, database_name string, table_no bigint, schema_name string, name string, "
    "tracked boolean, key_manifest string, foreign_keys array<struct<fk_name string, "
    "ref_table_no bigint, ordinal int, column_name string, ref_column_name string>>",
)
REQUESTS = Table(
    "registration_requests",
    "request_id bigint, requested_at timestamp_ntz, name string, server_name string, "
    "database_name string, endpoint string, broker string, retention_hours int, table_list string",
)

JOURNAL = Table(
    "change_journal",
    "entity_id bigint, row_key string, version bigint, operation string, context binary, "
    "commit_ts timestamp_ntz, landed_ts timestamp_ntz",
    folders=(PartitionColumn("commit_date", "date", "commit_ts"), ENTITY_BUCKET),
    sorted_by=("entity_id", "version"),
)
SNAPSHOTS = Table(
    "balance_snapshots",
    "snapshot_no int, taken_at timestamp_ntz, source_version bigint, site_no bigint, sku string, "
    "barcode string, quantity int, unit_cost decimal(12,2), status string, active boolean, "
    "note string, counted_at timestamp_ntz, refill_site_no bigint, refill_sku string",
)
# All keys of a table at one version of its source. An empty table has a single null key.
KEY_EXPORTS = Table(
    "key_exports",
    "entity_id bigint, source_version bigint, taken_at timestamp_ntz, row_key string",
)
ENVELOPES = Table(
    "change_envelopes",
    "envelope_id bigint, entity_id bigint, requested_at timestamp_ntz, body string",
)

# The columns after duration_s are null for runs logged by other collectors.
VERSION_LOG = Table(
    "version_log",
    "run_id bigint, entity_id bigint, version bigint, change_count bigint, started timestamp_ntz, "
    "duration_s int, mark_before bigint, inserts bigint, updates bigint, deletes bigint, "
    "landed_until timestamp_ntz",
    id_columns=("run_id",),
)
ITEM_LOG = Table(
    "item_log",
    "item_id bigint, run_id bigint, version bigint, operation string, context binary, "
    "row_key string",
    id_columns=("item_id", "run_id"),
    folders=(RUN_RANGE,),
    sorted_by=("run_id",),
)

# Metadata retained for pruned items; see ``retention.reported_versions``.
PRUNED_RANGES = Table(
    "pruned_ranges",
    "entity_id bigint, pruned_version bigint, pruned_until timestamp_ntz",
)
OWED_CHANGES = Table("owed_changes", "entity_id bigint, row_key string, version bigint")

# Summary of the journal rows purged when an entity's authority was disabled.
PURGES = Table(
    "purges", "entity_id bigint, removed_rows bigint, removed_version bigint"
)

# Failed calls reported by collectors. The store's own error table also keeps the rejected row.
ERROR_LOG = Table(
    "error_log",
    "error_id bigint, error_number int, description string, logged_at timestamp_ntz, "
    "procedure_name string, line_number int, user_name string, machine_name string",
)
ERRORS = Table("errors", f"{ERROR_LOG.ddl}, payload string", id_columns=("error_id",))
STATEMENTS = Table(
    "statement_calls",
    "statement_id bigint, template string, params string, param_list array<string>",
)

REGISTRY_TABLES = (AUTHORITIES, ENTITIES, ENTITY_KEYS, CATALOG)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``child`` to ``parent`` on their shared ``column``."""

    child: Table
    parent: Table
    column: str


ENTITY_AUTHORITY_FK = ForeignKey(ENTITIES, AUTHORITIES, "authority_id")
KEY_ENTITY_FK = ForeignKey(ENTITY_KEYS, ENTITIES, "entity_id")
RUN_ENTITY_FK = ForeignKey(VERSION_LOG, ENTITIES, "entity_id")
ITEM_RUN_FK = ForeignKey(ITEM_LOG, VERSION_LOG, "run_id")
CHANGE_ENTITY_FK = ForeignKey(JOURNAL, ENTITIES, "entity_id")

CONTROL_FOREIGN_KEYS = (ENTITY_AUTHORITY_FK, KEY_ENTITY_FK, RUN_ENTITY_FK, ITEM_RUN_FK)
