"""Store token ids as raw binary shards, with constant-time lookup by document id.

Directory layout:

``shards/*.bin``
    Raw little-endian token ids, with documents concatenated in ascending ``doc_id`` order.
``documents/``
    A Parquet table of every document's shard, offset and length.
``index/*.mph``
    The partitions of a minimal perfect hash index. Each stores its pilots, followed by one record
    per slot with a key's fingerprint and location. A lookup takes three small reads: the pilot,
    the record and the token ids.
``manifest.json``
    The token id dtype, and the names and sizes of the shards and index partitions.

Each task attempt writes its own files, and the manifest lists only those of successful attempts.
It is published last, so a lost executor or a failed job cannot leave an incorrect result.
"""

import json
import math
import re
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import perfect_hash
from tidemark.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    slice_by_size,
)
from tidemark.llm.corpus import whole_text
from tidemark.llm.tokens import Encoder
from tidemark.session import shuffle_partitions
from tidemark.sources.files import Folder
from tidemark.sources.scratch import materialize

_MANIFEST_FILE = "manifest.json"
_INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
_LOCATION_DDL = "offset bigint, shard int, n_tokens int"
_IDS_PER_READ = 2 << 20
_MIN_SHARD_BYTES = 1 << 20
# Spark's xxhash64 seed, and the salt prepended to a key to derive its second hash.
_SEED, _SECOND = 42, "#"


@dataclass(frozen=True)
class TokenFiles:
    """A committed token dataset. ``shards`` and ``index`` list files with token or key counts."""

    path: str
    id_type: str
    shards: list[tuple[str | None, int]]
    index: list[tuple[str | None, int]]

    @classmethod
    def open(cls, path: str) -> "TokenFiles":
        """Load the manifest from an absolute path or URI. Does not require a Spark session."""
        with _open_reader(path, _MANIFEST_FILE) as manifest:
            return cls(**json.loads(manifest.read()) | {"path": str(path)})

    def get(self, doc_id: int | str) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Does not require a Spark session."""
        first_hash, second_hash = (
            np.array(
                [xxhash.xxh64_intdigest(f"{prefix}{doc_id}".encode(), _SEED)], np.uint64
            )
            for prefix in ("", _SECOND)
        )
        file_name, num_keys = self.index[first_hash.view(np.int64)[0] % len(self.index)]
        if not num_keys:
            return None
        with _open_reader(self.path, file_name) as index_file:
            pilot = _read_array(
                index_file,
                perfect_hash.PILOT_DTYPE,
                perfect_hash.buckets(first_hash, num_keys)[0],
                1,
            )
            slot = perfect_hash.compute_slots(second_hash, pilot, num_keys)[0]
            (record,) = _read_array(
                index_file, _INDEX_RECORD_DTYPE, slot, 1, _pilot_bytes(num_keys)
            )
        if record["fingerprint"] != second_hash[0]:
            return None
        with _open_reader(self.path, self.shards[record["shard"]][0]) as shard_file:
            return _read_array(
                shard_file, np.dtype(self.id_type), record["offset"], record["n_tokens"]
            )

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Like ``read``, but only for each distinct ``doc_id`` in ``keys`` found in the index."""
        hashed_df = _with_hashes(
            keys.select("doc_id").dropna().distinct(), len(self.index)
        )
        locations_df = hashed_df.groupBy("part").applyInArrow(
            lambda partition_keys: self._locate(partition_keys),
            f"{_doc_id_ddl(keys)}, {_LOCATION_DDL}",
        )
        return self._with_ids(locations_df)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents: ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids``.

        ``ids`` is a binary column of little-endian unsigned 32-bit integers.
        """
        return self._with_ids(spark.read.parquet(f"{self.path}/documents"))

    def _locate(self, keys: pa.Table) -> pa.Table:
        file_name, num_keys = self.index[keys["part"][0].as_py()]
        candidates, is_match = np.zeros(len(keys), _INDEX_RECORD_DTYPE), np.zeros(
            len(keys), bool
        )
        if num_keys:
            first_hash, second_hash = _extract_hashes(keys)
            with _open_reader(self.path, file_name) as index_file:
                pilots = _read_array(
                    index_file,
                    perfect_hash.PILOT_DTYPE,
                    0,
                    perfect_hash.bucket_count(num_keys),
                )
                records = _read_array(
                    index_file, _INDEX_RECORD_DTYPE, 0, num_keys, _pilot_bytes(num_keys)
                )
            pilots = pilots[perfect_hash.buckets(first_hash, num_keys)]
            candidates = records[
                perfect_hash.compute_slots(second_hash, pilots, num_keys)
            ]
            is_match = candidates["fingerprint"] == second_hash
        locations = {
            field: candidates[field].copy() for field in _INDEX_RECORD_DTYPE.names[1:]
        }
        return pa.table({"doc_id": keys["doc_id"], **locations}).filter(is_match)

    def _with_ids(self, locations_df: DataFrame) -> DataFrame:
        partitioned_df = locations_df.repartitionById(max(len(self.shards), 1), "shard")
        return partitioned_df.sortWithinPartitions("shard", "offset").mapInArrow(
            self._fetch,
            f"{_doc_id_ddl(locations_df)}, start bigint, n_tokens bigint, ids binary",
        )

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read token ids at sorted locations in one shard, coalescing contiguous reads."""
        id_type = np.dtype(self.id_type)
        shard_starts = sizes_to_offsets([n for _, n in self.shards])
        for batch in batches:
            for row_slice in slice_by_size(batch["n_tokens"].to_numpy(), _IDS_PER_READ):
                locations = batch[row_slice]
                shard, offsets = (
                    locations["shard"][0].as_py(),
                    locations["offset"].to_numpy(),
                )
                lengths = locations["n_tokens"].to_numpy().astype(np.int64)
                ends = offsets + lengths
                gaps = 1 + np.flatnonzero(offsets[1:] != ends[:-1])
                with _open_reader(self.path, self.shards[shard][0]) as file:
                    chunks = [
                        _read_array(
                            file,
                            id_type,
                            offsets[start],
                            ends[stop - 1] - offsets[start],
                        )
                        for start, stop in pairwise([0, *gaps, len(offsets)])
                    ]
                token_ids = to_binary_array(
                    np.concatenate(chunks, dtype="<u4"), sizes_to_offsets(lengths)
                )
                columns = [
                    locations["doc_id"],
                    shard_starts[shard] + offsets,
                    lengths,
                    token_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    keys_per_partition: int = 1_000_000,
    shard_bytes: int = 256 << 20,
) -> TokenFiles:
    """Tokenize all documents into a new shared directory, one shard per ``shard_bytes`` of text.

    A small corpus uses smaller shards, down to 1 MiB, so that it is still encoded in parallel.
    Texts are never truncated or split across shards.

    Every row is written; a null or empty text yields only the end-of-text token. Rows with a null
    ``doc_id`` sort first and are not indexed. Rows with a duplicate ``doc_id`` are ordered by text
    hash, and the index points to the first. Other columns are ignored, and an empty input produces
    a valid, empty dataset. ``doc_id`` must be an integer or a string. Each index partition holds
    up to roughly ``keys_per_partition`` keys.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(path)
    path, sort_keys = folder.full_path(), ["doc_id", F.xxhash64("text")]
    texts_df = docs.select("doc_id", whole_text().alias("text"))
    locations_df = materialize(
        texts_df.repartitionByRange(
            _shard_count(texts_df, encoder, shard_bytes), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_write_token_shard, path=path, encoder=encoder),
            f"{_doc_id_ddl(docs)}, {_LOCATION_DDL}, file string",
        ),
        f"{path}/documents",
    )
    shard_stats = (
        locations_df.groupBy("shard", "file")
        .agg(F.sum("n_tokens"), F.count("*"))
        .collect()
    )
    num_partitions = max(
        shuffle_partitions(spark),
        math.ceil(sum(row[3] for row in shard_stats) / keys_per_partition),
    )
    first_locations_df = (
        locations_df.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.min(F.struct("shard", "offset", "n_tokens")).alias("place"))
        .select("doc_id", "place.*")
    )
    index_stats = (
        _with_hashes(first_locations_df, num_partitions)
        .groupBy("part")
        .applyInArrow(
            lambda keys: _write_index_partition(keys, path),
            "part long, file string, n long",
        )
        .collect()
    )
    shard_files = _collect_file_sizes(
        shard_stats, max((row.shard + 1 for row in shard_stats), default=0)
    )
    token_files = TokenFiles(
        path,
        encoder.id_type.str,
        shard_files,
        _collect_file_sizes(index_stats, num_partitions),
    )
    folder.publish_text(_MANIFEST_FILE, json.dumps(asdict(token_files)))
    return token_files


def _shard_count(texts_df: DataFrame, encoder: Encoder, shard_bytes: int) -> int:
    total_bytes = (
        texts_df.agg(F.sum(F.octet_length("text") + encoder.id_type.itemsize)).first()[
            0
        ]
        or 1
    )
    parallelism = min(
        shuffle_partitions(texts_df.sparkSession), total_bytes // _MIN_SHARD_BYTES
    )
    return max(parallelism, math.ceil(total_bytes / shard_bytes))


def _write_token_shard(
    batches: Iterator[pa.RecordBatch], path: str, encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    file_name = f"shards/{shard:06d}-{uuid.uuid4().hex}.bin"
    with _open_writer(path, file_name) as file:
        for doc_ids, token_ids in encoder.encode(chain([first_batch], batches)):
            data, offsets = to_bytes_and_offsets(token_ids)
            offsets = (file.tell() + offsets) // encoder.id_type.itemsize
            file.write(data)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "offset": offsets[:-1],
                    "shard": np.full(len(token_ids), shard, np.int32),
                    "n_tokens": np.diff(offsets).astype(np.int32),
                    "file": pa.repeat(file_name, len(token_ids)),
                }
            )


def _write_index_partition(keys: pa.Table, path: str) -> pa.Table:
    first_hash, second_hash = _extract_hashes(keys)
    pilots = perfect_hash.find_pilots(first_hash, second_hash)
    slots = perfect_hash.compute_slots(
        second_hash, pilots[perfect_hash.buckets(first_hash, len(keys))], len(keys)
    )
    records = np.zeros(len(keys), _INDEX_RECORD_DTYPE)
    records["fingerprint"][slots] = second_hash
    for field in _INDEX_RECORD_DTYPE.names[1:]:
        records[field][slots] = keys[field].to_numpy()
    partition_id = keys["part"][0].as_py()
    file_name = f"index/{partition_id:06d}-{uuid.uuid4().hex}.mph"
    with _open_writer(path, file_name) as file:
        file.write(pilots.tobytes() + records.tobytes())
    return pa.table({"part": [partition_id], "file": [file_name], "n": [len(keys)]})


def _collect_file_sizes(
    file_stats: list[tuple], count: int
) -> list[tuple[str | None, int]]:
    """Return (file name, size) for partitions 0 to ``count - 1``, with (None, 0) for empty ones."""
    files_by_partition = {
        partition_id: (file_name, size)
        for partition_id, file_name, size, *_ in file_stats
    }
    return [
        files_by_partition.get(partition_id, (None, 0)) for partition_id in range(count)
    ]


def _doc_id_ddl(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}"


def _with_hashes(keys: DataFrame, num_partitions: int) -> DataFrame:
    key = F.col("doc_id").cast("string")
    first_hash = F.xxhash64(key)
    second_hash = F.xxhash64(F.concat(F.lit(_SECOND), key))
    return keys.withColumns(
        {
            "first": first_hash,
            "second": second_hash,
            "part": F.pmod(first_hash, num_partitions),
        }
    )


def _extract_hashes(keys: pa.Table) -> list[np.ndarray]:
    return [keys[column].to_numpy().view(np.uint64) for column in ("first", "second")]


def _pilot_bytes(keys: int) -> int:
    return perfect_hash.bucket_count(keys) * perfect_hash.PILOT_DTYPE.itemsize


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, byte_offset: int = 0
) -> np.ndarray:
    data = file.read_at(
        int(count) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
    )
    return np.frombuffer(data, dtype, count)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^/", "file:/", str(path)))
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def _open_reader(path: str, file_name: str) -> pa.NativeFile:
    fs, base_dir = _resolve_filesystem(path)
    return fs.open_input_file(f"{base_dir}/{file_name}")


def _open_writer(path: str, file_name: str) -> pa.NativeFile:
    fs, base_dir = _resolve_filesystem(path)
    fs.create_dir(f"{base_dir}/{file_name}".rpartition("/")[0])
    return fs.open_output_stream(f"{base_dir}/{file_name}", compression=None)
