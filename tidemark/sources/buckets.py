"""Read and write Parquet folders bucketed by key.

Joins and aggregations on the bucket key need no shuffle. Spark only reads bucketing metadata from
its catalog, so a folder is registered as a table just long enough to plan a read or run a write.
The bucket spec is stored alongside the data files, so no persistent metastore is required.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tidemark.functions.names import identifier
from tidemark.session import shuffle_partitions
from tidemark.sources.files import Folder

_LAYOUT_FILE = "_buckets.json"


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into one partition per bucket."""
    return df.repartition(shuffle_partitions(df.sparkSession), *map(identifier, keys))


def write_buckets(df: DataFrame, folder: Folder, keys: Sequence[str]) -> None:
    """Write one bucket per shuffle partition, so that both sides of a join are co-partitioned.

    Input from ``repartition_by_key``, or from a join on the keys, produces one file per bucket.
    """
    layout = {"keys": list(keys), "buckets": shuffle_partitions(df.sparkSession)}
    folder.publish_text(_LAYOUT_FILE, json.dumps(layout))
    with _temp_external_table(folder, df.schema.toNullable().toDDL()) as table_name:
        df.write.insertInto(table_name)


def is_bucketed(folder: Folder) -> bool:
    """Return whether the folder was written by ``write_buckets``."""
    return folder.has(_LAYOUT_FILE)


def read_buckets(folder: Folder, ddl: str) -> DataFrame:
    """Read a bucketed folder with the schema ``ddl``, which must include the bucket keys."""
    with _temp_external_table(folder, ddl) as table_name:
        return folder.spark.table(table_name)


@contextmanager
def _temp_external_table(folder: Folder, ddl: str) -> Iterator[str]:
    """Temporarily register the folder as an external table. Dropping it preserves the files."""
    layout = json.loads(folder.read_text(_LAYOUT_FILE))
    table_name = f"tidemark_{uuid.uuid4().hex}"
    keys = ", ".join(map(identifier, layout["keys"]))
    folder.spark.sql(
        f"CREATE TABLE {table_name} ({ddl}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
        f"INTO {layout['buckets']:d} BUCKETS LOCATION :path",
        {"path": folder.full_path()},
    )
    try:
        yield table_name
    finally:
        folder.spark.sql(f"DROP TABLE {table_name}")
