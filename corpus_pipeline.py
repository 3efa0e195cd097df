"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables,
and processes the output of the previous stage. All but the last return the columns of ``docs``.
Every stage handles texts of any length without truncation, and returns no rows for empty input.

Usage: ``spark-submit corpus_pipeline.py INPUT OUTPUT``.
"""

import argparse
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import BENCHMARK, DOCUMENTS
from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.language_id import fit_language_identifier
from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.queries import default_encoder
from tidemark.session import build_session
from tidemark.sources.files import Folder
from tidemark.sources.scratch import materialize, new_scratch_path

_INPUT, _FINISHED = "input.txt", "finished.txt"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop texts in unknown languages.

    Null texts and texts without letters are dropped. Only the text is classified, so a null
    ``lang`` or id has no effect and duplicate rows get the same result. Other columns pass through.
    """
    return docs.filter(~fit_language_identifier(docs).predict("text").rejected)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and recompute ``n_chars``.

    Each such line is kept in one document. A row that loses most of its text, beyond a header and
    a footer, is dropped as the remnant of a duplicate. All other rows are kept, even with null or
    empty text, and other columns pass through.
    """
    deduplicated_df = drop_repeated_lines(docs, drop_remnants=True)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Identical rows count as duplicates, as do all null and empty texts. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter one.

    All other rows are unchanged, including duplicates and rows with nulls.
    """
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and return one row per training sequence."""
    return pack_documents(docs, default_encoder())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", keep_one_per_class),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. An empty table produces no sequences.

    Each result is written as Parquet under ``spark.checkpoint.dir`` and read back, so losing an
    executor requires recomputing at most part of one stage.
    """
    *_, sequences_path = write_stages(
        spark, sf_dir, new_scratch_path(spark, "pipeline")
    ).values()
    return spark.read.parquet(sequences_path)


def write_stages(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Run the stages missing from ``output`` and return each stage's Parquet path by name.

    A failed job resumes from the stage that failed. Each attempt writes to its own directory and is
    committed once the stage's ``finished.txt`` points to it; nothing is overwritten or deleted.
    Raises ``FileExistsError`` if ``output`` was created for a different input directory. Use a new
    ``output`` if the input tables change.
    """
    root = Folder(spark, output)
    input_path = Folder(spark, sf_dir).full_path()
    if not root.has(_INPUT):
        root.publish_text(_INPUT, input_path)
    if (recorded_input_path := root.read_text(_INPUT)) != input_path:
        raise FileExistsError(f"{output} holds the results of {recorded_input_path}.")
    docs = DOCUMENTS.read(spark, sf_dir)
    stage_paths = {}
    for name, stage in STAGES:
        folder = Folder(spark, f"{root.path}/{name}")
        stage_paths[name] = _write_stage_if_missing(
            folder, partial(stage, spark, docs, sf_dir)
        )
        docs = spark.read.parquet(stage_paths[name])
    return stage_paths


def _write_stage_if_missing(folder: Folder, compute: Callable[[], DataFrame]) -> str:
    if not folder.has(_FINISHED):
        attempt_dir = f"attempt-{uuid.uuid4().hex}"
        materialize(compute(), f"{folder.path}/{attempt_dir}")
        folder.publish_text(_FINISHED, attempt_dir)
    return f"{folder.path}/{folder.read_text(_FINISHED)}"


def main() -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the stages; give it again to resume")
    args, spark = parser.parse_args(), build_session()
    for name, path in write_stages(spark, args.input, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
