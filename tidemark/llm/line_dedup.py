"""Sort-based deduplication of lines shared by many documents.

The 128-bit line hashes are range-partitioned and sorted along with their document key and position.
The document key is part of the partition key, so even a line found in every document is spread over
many tasks. Each task scans its rows and keeps a line in the first document that contains it. The
result is a run-length encoded bitmap per document; no text is shuffled until bitmaps are applied.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import changes
from tidemark.llm.corpus import document_key, with_row_struct, lower_ascii, whole_text
from tidemark.llm.sieve import BloomFilter
from tidemark.sources.scratch import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def compute_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``key``, ``n_lines``, ``n_dropped`` and the ``keep`` bitmap for each row.

    Lines are split on line feeds and compared ignoring surrounding ASCII whitespace and ASCII case.
    A line of at least ``min_chars`` code points that appears in at least ``min_documents``
    documents is kept only in the one with the largest id, which retains every occurrence. ``key``
    is the ``document_key``, and ``keep`` lists runs of kept lines as zero-based
    ``(start, length)``.

    A null or empty text counts as one empty line, and long texts are not truncated. Rows with the
    same id and text count as one document and get identical results. Null ids sort lowest, and
    different texts with the same id are ordered by hash. Other columns are ignored, and empty input
    returns an empty result.
    """
    hashed = materialize(_hash_lines(docs, min_chars))
    occurrences = hashed.select("key", F.inline("lines"))
    sort_keys = ["high", "low", F.desc("key"), "position"]
    candidates = materialize(
        occurrences.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_find_duplicates_in_partition, min_documents=min_documents),
            occurrences.schema.toNullable().add("at_edge", "boolean"),
        )
    )
    dropped = (
        candidates.filter("NOT at_edge")
        .unionByName(
            _find_boundary_duplicates(candidates.filter("at_edge"), min_documents)
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )
    dropped_positions = F.coalesce("dropped", F.array())
    return hashed.join(dropped, "key", "left").select(
        "key",
        F.col("n_lines").cast("bigint"),
        F.size(dropped_positions).cast("bigint").alias("n_dropped"),
        _kept_line_ranges(dropped_positions, F.col("n_lines")).alias("keep"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row as a ``row`` struct with only the kept lines as text, plus ``n_dropped``.

    ``n_lines`` and ``n_chars`` describe the original text. A text with no dropped lines is
    unchanged, even if null. Only rows that pass a Bloom filter of the changed documents are
    shuffled to join with their bitmaps.
    """
    changed_bitmaps = materialize(
        bitmaps.filter("n_dropped > 0").dropDuplicates(["key"])
    )
    fingerprint = F.col("key.fingerprint")
    candidates, unchanged = BloomFilter(changed_bitmaps, fingerprint).split(
        with_row_struct(docs, key=document_key()), fingerprint
    )
    # Bitmaps grow with the corpus, so never broadcast them. A sort-merge join can spill to disk.
    joined = candidates.join(changed_bitmaps.hint("merge"), "key", "left").unionByName(
        unchanged, allowMissingColumns=True
    )
    lines = F.when(F.isnotnull("keep"), F.split(whole_text("row.text"), "\n"))
    kept_lines = F.flatten(
        F.transform("keep", lambda run: F.slice("lines", run.start + 1, run.length))
    )
    # Referencing ``lines`` twice stops the optimizer from re-splitting the text for every run.
    text = F.when(F.isnull("lines"), F.col("row.text")).otherwise(
        F.array_join(kept_lines, "\n")
    )
    return joined.withColumn("lines", lines).select(
        F.col("row").withField("text", text).alias("row"),
        F.coalesce("n_lines", F.size(F.split(whole_text("row.text"), "\n"))).alias(
            "n_lines"
        ),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.length(whole_text("row.text")).alias("n_chars"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    drop_remnants: bool = False,
) -> DataFrame:
    """Remove the duplicate lines found by ``compute_keep_bitmaps``, preserving all columns.

    By default all rows are returned, even if a text becomes empty. With ``drop_remnants``, a row is
    dropped if it loses all its lines, or loses more than two (a header and a footer) that make up
    most of its lines and characters. Such a document was mostly a copy of other texts, and later
    deduplication could not recognise the remainder.
    """
    deduped = apply_bitmaps(docs, compute_keep_bitmaps(docs, min_chars, min_documents))
    if drop_remnants:
        mostly_removed = "n_dropped > 2 AND 2 * n_dropped > n_lines AND 2 * length(row.text) < n_chars"
        deduped = deduped.filter(f"n_dropped < n_lines AND NOT ({mostly_removed})")
    return deduped.select("row.*")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_line(line: Column, position: Column) -> Column:
        high = F.xxhash64(line)
        low = F.xxhash64(F.lit("low"), line)
        entry = F.struct(
            high.alias("high"), low.alias("low"), position.alias("position")
        )
        return F.when(F.length(line) >= min_chars, entry)

    lines = F.split(lower_ascii(whole_text()), "\n")
    stripped = F.transform("lines", lambda line: F.btrim(line, F.lit(_WHITE_SPACE)))
    return docs.select(document_key().alias("key"), lines.alias("lines")).select(
        "key",
        F.size("lines").alias("n_lines"),
        F.array_compact(F.transform(stripped, hash_line)).alias("lines"),
    )


def _find_duplicates_in_partition(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's duplicates, plus unresolved boundary rows flagged ``at_edge``.

    Only the first and last line hashes can span partitions, and only their first ``min_documents``
    documents need a cross-partition check. Likewise, only the last hash's leading documents are
    carried over between batches.
    """
    carryover, on_first_line = [], True
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        is_new_line = changes(rows["high"].to_numpy(), rows["low"].to_numpy())
        is_new_doc = is_new_line | changes(rows["key"].field("fingerprint").to_numpy())
        is_new_row = is_new_doc | changes(rows["position"].to_numpy())
        line_idx = np.cumsum(is_new_line) - 1
        doc_idx = np.cumsum(is_new_doc)
        rank = doc_idx - doc_idx[is_new_line][line_idx]
        is_frequent = np.bincount(line_idx, is_new_doc)[line_idx] >= min_documents
        is_leading = is_new_row & (rank < min_documents)
        is_pending = is_leading & (line_idx == line_idx[-1])
        at_edge = is_leading & (line_idx == 0) & on_first_line
        should_emit = (at_edge | (is_new_row & is_frequent & (rank > 0))) & ~is_pending
        yield rows.append_column("at_edge", pa.array(at_edge)).filter(should_emit)
        carryover = [rows.filter(is_pending)]
        on_first_line = on_first_line and line_idx[-1] == 0
    for rows in carryover:
        yield rows.append_column("at_edge", pa.repeat(True, len(rows)))


def _find_boundary_duplicates(
    boundary_rows: DataFrame, min_documents: int
) -> DataFrame:
    line_window = Window.partitionBy("high", "low")
    return (
        boundary_rows.withColumn(
            "rank", F.dense_rank().over(line_window.orderBy(F.desc("key")))
        )
        .withColumn("documents", F.max("rank").over(line_window))
        .filter((F.col("rank") > 1) & (F.col("documents") >= min_documents))
        .select(*boundary_rows.columns)
    )


def _kept_line_ranges(dropped_positions: Column, n_lines: Column) -> Column:
    runs = F.zip_with(
        F.array_prepend(dropped_positions, -1),
        F.array_append(dropped_positions, n_lines),
        lambda prev_pos, next_pos: F.struct(
            (prev_pos + 1).alias("start"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run.length > 0)
