"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import TidemarkError


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise TidemarkError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tidemark-{sc.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new directory (a scratch path by default) and read it back.

    This truncates the lineage and, unlike ``checkpoint()``, gives the optimizer accurate size
    statistics.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
