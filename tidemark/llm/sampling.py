"""Size-bounded stratified sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import whole_text
from tidemark.sources.scratch import materialize


@dataclass(frozen=True)
class Sample:
    """Shuffled texts, their labels, and weights that restore the original class distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    classes: int,
    max_rows: int,
    max_bytes: int,
) -> Sample:
    """Sample up to ``max_rows`` untruncated texts by id hash, totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label_col``, with values from 0 to ``classes - 1``. Both limits
    are split equally between classes so that rare classes are well represented. Out-of-range
    labels, null labels and null ids are ignored. Duplicate ids resolve to the highest label and the
    first text in sort order.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").between(0, classes - 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"), F.xxhash64("doc_id").alias("lot"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.limit(0)
    for label in range(classes):
        class_rows = valid_labels.filter(F.col("label") == label)
        sampled_labels = sampled_labels.union(
            class_rows.orderBy("lot").limit(max_rows // classes)
        )
    candidates = materialize(
        docs.select("doc_id", whole_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("lot", "label")
        .agg(F.min("text").alias("text"))
    )
    remaining_bytes = [max_bytes // classes] * classes
    selected_hashes = []
    sizes = candidates.select("lot", "label", F.octet_length("text"))
    for id_hash, label, size in sorted(sizes.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_hashes.append(id_hash)
    hashes_df = docs.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected_hashes, pa.int64())})
    )
    sample = candidates.join(F.broadcast(hashes_df), "lot").toArrow().sort_by("lot")
    targets = sample["label"].to_numpy()
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    priors = np.array([class_counts[label] for label in targets]) / max(
        sum(class_counts.values()), 1
    )
    weights = priors * len(targets) / np.bincount(targets, minlength=classes)[targets]
    return Sample(sample["text"].combine_chunks(), targets, weights)
