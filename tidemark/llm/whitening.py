"""PCA whitening of embeddings, using the covariance of their distinct vectors.

Vectors are first quantized to integers and deduplicated. Each distinct vector is weighted in the
fit by either one or its occurrence count. Each task centres its vectors on the exact mean and
computes a partial scatter matrix, and Spark sums these matrices row by row. Each distinct vector
is then whitened once, and the result is joined back to the input rows.

The driver holds one dimensions-by-dimensions matrix, so its memory use does not grow with the row
count.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.llm.batches import to_list_array
from tidemark.operators.skew import join_lookup
from tidemark.sources.scratch import materialize

MAX_DIMENSIONS = 8192
# Number of matrix elements that a task processes per chunk.
_CELLS = 1 << 22


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted model: total weight ``count``, exact weighted ``sums`` and top principal components.

    Each column of ``components`` is a unit eigenvector of the covariance matrix, signed so that its
    largest-magnitude element is positive. ``variances`` holds the eigenvalues in descending order;
    those within rounding error of zero are set to 0.
    """

    scale: int
    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is zero."""
        return self.variances / (self.total_variance or 1)

    def transform(self, embedding: Column | str) -> Column:
        """Whiten an embedding, including one not seen during fitting. Return null if it is invalid.

        Elements beyond the fitted dimensions are ignored.
        """
        return F.when(
            _is_valid_embedding(embedding),
            self.project(_quantize(embedding, self.scale)),
        )

    def project(self, x: Column | str) -> Column:
        """Whiten a quantized vector. Zero-variance components yield 0."""
        mean = _mean(self.sums, self.count)
        matrix = self.components / np.sqrt(
            np.where(self.variances > 0, self.variances, np.inf)
        )

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            values = np.vstack(
                [chunk @ matrix for _, chunk in _iter_centred_chunks(vectors, mean)]
            )
            row_indices = np.repeat(np.arange(len(vectors)), matrix.shape[1])
            return to_list_array(values.reshape(-1), row_indices, len(vectors))

        return whiten(x)

    def deviation(self, x: Column | str) -> Column:
        """Return a quantized vector's exact squared distance to the mean, times ``count`` squared.

        The result is null on 64-bit overflow.
        """
        sums_sql = ", ".join(f"try_cast('{total}' AS BIGINT)" for total in self.sums)

        def squared_diff(value: Column, total: Column) -> Column:
            scaled = F.try_multiply(F.coalesce(value, F.lit(0)), F.lit(self.count))
            diff = F.try_subtract(scaled, total)
            return F.try_multiply(diff, diff)

        squares = F.zip_with(
            x, F.expr(f"CAST(array({sums_sql}) AS ARRAY<BIGINT>)"), squared_diff
        )
        return F.aggregate(squares, F.lit(0).cast("bigint"), F.try_add)


@dataclass(frozen=True)
class WhiteningResult:
    """The whitened ``rows``, the fitted ``model`` and the whitening error.

    ``identity_error`` is the maximum absolute difference between the identity matrix and the
    covariance of the whitened values, weighted as in the fit. It excludes zero-variance components.
    """

    rows: DataFrame
    model: WhiteningModel
    identity_error: float


def whiten_embeddings(
    embeddings: DataFrame,
    components: int = 4,
    scale: int = 256,
    count_copies: bool = False,
) -> WhiteningResult:
    """Whiten the ``embedding`` column, quantizing each element ``c`` to ``floor(scale * c)``.

    Output rows contain ``vec_id``, ``copies`` (the quantized vector's occurrence count), its
    ``deviation`` and ``whitened``, an array of up to ``components`` values. Each distinct vector
    has weight one in the fit, or its occurrence count if ``count_copies`` is set.

    Rows whose vector is null or has a null or non-finite element are dropped. Every other row
    produces one output row, including duplicates and rows with a null id. Shorter vectors, even
    empty ones, are zero-padded to the longest; exceeding ``MAX_DIMENSIONS`` raises ``ValueError``.
    Quantized elements are clamped to the 64-bit range. Components of equal variance form an
    arbitrary orthonormal basis of their eigenspace. Other columns are ignored, and empty input
    produces no rows.
    """
    vectors = embeddings.filter(_is_valid_embedding("embedding")).select(
        "vec_id",
        _quantize("embedding", scale).alias("x"),
        F.size("embedding").alias("size"),
    )
    weight = F.col("copies") if count_copies else F.lit(1).cast("bigint")
    stats = Observation()
    distinct_vectors = materialize(
        vectors.groupBy("x")
        .agg(F.count("*").alias("copies"), F.max("size").alias("size"))
        .withColumn("weight", weight)
        .observe(
            stats, F.sum("weight").alias("count"), F.max("size").alias("dimensions")
        )
    )
    count, dimensions = (stats.get[name] or 0 for name in ("count", "dimensions"))
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"A vector has {dimensions} entries, more than {MAX_DIMENSIONS}."
        )
    model = _fit_whitening_model(distinct_vectors, count, dimensions, components, scale)
    whitened = materialize(
        distinct_vectors.select(
            _fingerprint(),
            *("weight", "copies"),
            model.deviation("x").alias("deviation"),
            model.project("x").alias("whitened"),
        )
    )
    # Materialize the join keys so that hot-key detection scans them instead of the full vectors.
    fingerprints = materialize(vectors.select("vec_id", _fingerprint()))
    rows = join_lookup(fingerprints, whitened.drop("weight"), "fingerprint").drop(
        "fingerprint"
    )
    return WhiteningResult(rows, model, _identity_error(whitened, model))


def _is_valid_embedding(embedding: Column | str) -> Column:
    return F.forall(
        embedding, lambda value: (F.abs(value) < float("inf")).eqNullSafe(True)
    )


def _quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize a vector and trim trailing zeros, so that zero padding does not affect equality."""

    def trim_trailing_zeros(x: Column) -> Column:
        last_nonzero = F.array_max(
            F.transform(x, lambda value, i: F.when(value != 0, i + 1))
        )
        trimmed = F.slice(x, 1, F.coalesce(last_nonzero, F.lit(0)))
        return F.when(F.try_element_at(x, F.lit(-1)) == 0, trimmed).otherwise(x)

    quantized = F.transform(
        embedding, lambda value: F.floor(scale * value.cast("double"))
    )
    return F.transform(F.array(quantized), trim_trailing_zeros)[0]


def _fingerprint() -> Column:
    """Hash the quantized vector to a 128-bit join key, so that the join shuffles no vectors."""
    hashes = F.xxhash64("x").alias("high"), F.xxhash64(F.lit("low"), "x").alias("low")
    return F.struct(*hashes).alias("fingerprint")


def _mean(sums: list[int], count: int) -> np.ndarray:
    return np.array([total / count for total in sums])


def _fit_whitening_model(
    df: DataFrame, count: int, dimensions: int, components: int, scale: int
) -> WhiteningModel:
    sums = [int(total) for total in _weighted_sums(df, "x", "decimal(19, 0)")]
    sums += [0] * (dimensions - len(sums))
    covariance = _scatter_matrix(df.select("x", "weight"), _mean(sums, count)) / max(
        count, 1
    )
    eigvals, eigvecs = np.linalg.eigh(covariance)
    eigvals, eigvecs = eigvals[::-1][:components], eigvecs[:, ::-1][:, :components]
    signs = [np.sign(max(vector, key=abs)) for vector in eigvecs.T]
    tolerance = eigvals.max(initial=0) * len(sums) * np.finfo(float).eps
    variances = np.where(eigvals > tolerance, eigvals, 0)
    return WhiteningModel(
        scale, count, sums, eigvecs * signs, variances, float(covariance.trace())
    )


def _identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    mean = _mean(_weighted_sums(whitened, "whitened", "double"), model.count)
    covariance = _scatter_matrix(whitened.select("whitened", "weight"), mean) / max(
        model.count, 1
    )
    return float(np.abs(covariance - np.diag(model.variances > 0)).max(initial=0))


def _weighted_sums(df: DataFrame, column: str, data_type: str) -> list:
    exploded = df.select("weight", F.posexplode(column))
    sums = exploded.groupBy("pos").agg(
        F.sum(F.col("col").cast(data_type) * F.col("weight"))
    )
    return [total for _, total in sorted(sums.collect())]


def _scatter_matrix(weighted_vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Return the weighted sum of the outer products of the vectors, centred on ``mean``."""
    schema = "row long, values array<double>"
    partials = weighted_vectors.mapInArrow(
        partial(_compute_partial_scatter, mean=mean), schema
    )
    total = (
        partials.repartition("row")
        .mapInArrow(_sum_matrix_rows, schema)
        .toArrow()
        .sort_by("row")
    )
    return pc.list_flatten(total["values"]).to_numpy().reshape(len(mean), len(mean))


def _iter_centred_chunks(
    vectors: pa.Array, mean: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and mean-centred matrix for each bounded-size chunk of vectors."""
    chunk_size = _CELLS // max(len(mean), 1)
    for start in range(0, len(vectors), chunk_size):
        chunk = vectors[start : start + chunk_size]
        sizes = pc.list_value_length(chunk).fill_null(0).to_numpy()
        dense = np.zeros((len(chunk), max(len(mean), sizes.max())))
        dense[np.arange(dense.shape[1]) < sizes[:, None]] = (
            chunk.flatten().fill_null(0).to_numpy()
        )
        yield slice(start, start + chunk_size), dense[:, : len(mean)] - mean


def _compute_partial_scatter(
    batches: Iterator[pa.RecordBatch], mean: np.ndarray
) -> Iterator[pa.RecordBatch]:
    scatter = np.zeros((len(mean), len(mean)))
    for vectors, weights in (batch.columns for batch in batches):
        for row_slice, chunk in _iter_centred_chunks(vectors, mean):
            scatter += (chunk.T * weights[row_slice].to_numpy()) @ chunk
    yield _to_record_batch(dict(enumerate(scatter)))


def _sum_matrix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(float)
    for batch in batches:
        for row_index, values in zip(batch["row"].to_pylist(), batch["values"]):
            totals[row_index] += values.values.to_numpy()
    yield _to_record_batch(totals)


def _to_record_batch(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = pa.array(list(rows.values()), pa.list_(pa.float64()))
    return pa.record_batch({"row": pa.array(list(rows), pa.int64()), "values": values})
