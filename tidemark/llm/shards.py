"""Sharded, sorted arrays of any size that tasks search through memory mapping.

Spark writes the shards to the shared folder as uncompressed Arrow files. Tasks memory-map them, so
only the pages a search touches are loaded, and all workers on a machine share those pages. If the
shared folder is not mounted, Spark distributes a copy to each executor once.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Row

from tidemark.llm.batches import changes, coalesce_batches
from tidemark.sources.files import Folder
from tidemark.sources.scratch import new_scratch_path

_FILE_SCHEME = "file:"


def write_shards(
    df: DataFrame, by: Sequence[str], key: str, shard_rows: int
) -> list[Row]:
    """Write the numeric columns of each group to shards sorted by an integer ``key``.

    Returns one row per shard with its group, ``first`` and ``last`` keys and ``uri``. Each task
    attempt writes its own files, and only files from the successful attempt are returned.
    """
    spark = df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "shards"))
    folder.create()
    write_fn = partial(
        _write_partition_shards,
        folder=folder.full_path(),
        by=list(by),
        key=key,
        shard_rows=shard_rows,
    )
    schema = f"{df.select(*by).schema.toNullable().toDDL()}, first long, last long, uri string"
    sorted_df = df.repartitionByRange(*by, key).sortWithinPartitions(*by, key)
    shards = sorted(sorted_df.mapInArrow(write_fn, schema).collect())
    for shard in shards:
        if not shard.uri.startswith(_FILE_SCHEME):
            spark.sparkContext.addFile(shard.uri)
    return shards


@lru_cache(maxsize=16_384)
def mapped(uri: str) -> dict[str, np.ndarray]:
    """Memory-map a shard and return its columns as zero-copy arrays, cached per worker."""
    is_local = uri.startswith(_FILE_SCHEME)
    path = (
        uri.removeprefix(_FILE_SCHEME)
        if is_local
        else SparkFiles.get(uri.rpartition("/")[2])
    )
    with pa.memory_map(path) as file:
        shard = pa.ipc.open_file(file).get_batch(0)
    return {name: shard[name].to_numpy() for name in shard.schema.names}


def _write_partition_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    by: list[str],
    key: str,
    shard_rows: int,
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", folder), safe="/:@")
    )
    for batch in coalesce_batches(batches, shard_rows):
        is_shard_start = changes(
            *(batch[name].to_numpy(zero_copy_only=False) for name in by)
        )
        is_shard_start[::shard_rows] = True
        for start, end in pairwise(
            [*np.flatnonzero(is_shard_start).tolist(), len(batch)]
        ):
            shard, name = batch[start:end].drop_columns(by), f"{uuid.uuid4().hex}.arrow"
            with fs.open_output_stream(f"{path}/{name}") as file:
                with pa.ipc.new_file(file, shard.schema) as writer:
                    writer.write_batch(shard)
            group = {column: batch[column][start : start + 1] for column in by}
            metadata = {
                "first": shard[key][:1],
                "last": shard[key][-1:],
                "uri": [f"{folder}/{name}"],
            }
            yield pa.record_batch(group | metadata)
