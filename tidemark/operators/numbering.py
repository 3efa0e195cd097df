"""Surrogate ids for new rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shuffle_partitions

_LANES_PER_PARTITION = 8
# The low 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROWS_PER_PARTITION = 1 << 33


def assign_ids(
    df: DataFrame,
    id_col: str,
    last_id: int,
    keys: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Assign unique ids greater than ``last_id``, increasing by ``order`` within equal ``keys``.

    Keys are hashed into buckets. Each bucket's ids start at its own offset and increment by the
    number of buckets. This leaves some gaps, but needs neither a global sort nor a counting pass,
    and is deterministic across task retries.
    """
    num_buckets = _LANES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    row_index = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*keys, *order))
        .cast("long")
        - 1
    )
    return (
        df.withColumn("_lane", F.pmod(F.xxhash64(*keys), num_buckets))
        .withColumn(id_col, row_index * num_buckets + F.col("_lane") + (last_id + 1))
        .drop("_lane")
    )


def assign_group_ids(
    groups: DataFrame, id_col: str, last_id: int, keys: Sequence[str]
) -> DataFrame:
    """Assign unique ids greater than ``last_id`` to the result of an aggregation by ``keys``.

    The aggregation's partitions serve as the id buckets, which avoids another shuffle; other input
    is shuffled once. Ids are stable across task retries but, unlike with ``assign_ids``, may differ
    between runs because Spark coalesces small partitions by size.
    """
    num_partitions = shuffle_partitions(groups.sparkSession)
    row_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    return (
        groups.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(
            id_col, row_index * num_partitions + F.spark_partition_id() + (last_id + 1)
        )
    )
