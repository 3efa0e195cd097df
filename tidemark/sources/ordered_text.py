"""Write text of any size in parallel, as part files that are globally sorted when concatenated."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.session import shuffle_partitions
from tidemark.sources.files import Folder
from tidemark.sources.scratch import materialize

TARGET_FILE_BYTES = 256 << 20
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.txt")


def write_ordered_lines(
    df: DataFrame,
    folder: str,
    line: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write one ``line`` per row to a new directory, partitioned by the ``by`` columns.

    Range partitioning gives each task a contiguous key range, and file names include the task
    number. A large group can thus span many files, which ``list_ordered_files`` returns in order.
    Ranges are roughly equal in bytes, regardless of line length. There is one range per shuffle
    partition, or one per ``file_bytes`` if that yields more. Nulls are written as empty lines.
    """
    keys, size_stats = [*by, *order_by], Observation()
    lines_df = df.select(*keys, F.coalesce(line, F.lit("")).alias("value"))
    metrics = F.sum(_line_bytes()).alias("total"), F.avg(_line_bytes()).alias("mean")
    # Sampling the range boundaries takes a separate pass, which would recompute the lines.
    lines_df = materialize(lines_df.observe(size_stats, *metrics))
    total_bytes, mean_bytes = (size_stats.get[name] or 1 for name in ("total", "mean"))
    num_partitions = max(
        shuffle_partitions(df.sparkSession), math.ceil(total_bytes / file_bytes)
    )
    ranged_df = _repartition_by_byte_size(lines_df, keys, num_partitions, mean_bytes)
    ranged_df.sortWithinPartitions(*keys).drop(*order_by).write.partitionBy(*by).text(
        str(folder)
    )


def list_ordered_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the part file paths of an output or partition directory in concatenation order."""
    directory = Folder(spark, folder)
    matches = filter(None, map(_PART_FILE_PATTERN.fullmatch, directory.names()))
    part_files = sorted((int(match[1]), int(match[2]), match[0]) for match in matches)
    return [f"{directory.path}/{name}" for _, _, name in part_files]


def _line_bytes() -> Column:
    return F.octet_length("value").cast("bigint") + 1


def _repartition_by_byte_size(
    lines_df: DataFrame, keys: Sequence[str], num_partitions: int, mean_bytes: float
) -> DataFrame:
    """Range-partition lines so that partitions are roughly equal in bytes.

    Spark balances ranges by row count, so long lines are weighted with null padding rows for their
    excess length. Padding rows never outnumber the lines and are dropped after the shuffle.
    """
    pad_count = F.greatest(
        F.round(_line_bytes() / mean_bytes).cast("int") - 1, F.lit(0)
    )
    padding = F.array_repeat(F.lit(None).cast("string"), pad_count)
    padded_df = lines_df.select(
        *keys, F.explode(F.concat(F.array("value"), padding)).alias("value")
    )
    # Use explode because the optimizer would push a plain filter below the shuffle.
    non_null_value = F.explode(F.array_compact(F.array("value")))
    return padded_df.repartitionByRange(num_partitions, *keys).select(
        *keys, non_null_value.alias("value")
    )
