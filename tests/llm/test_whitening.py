"""Tests for distributed whitening against a NumPy SVD of the full dataset."""

import math

import numpy as np
import pytest

from tests.support import create_df, collect_dicts, rows
from tidemark.llm import whitening
from tidemark.llm.corpus import EMBEDDINGS
from tidemark.llm.whitening import whiten_embeddings

INVALID_VECTORS = [None, [1.0, None], [math.nan, 0.0], [math.inf], [0.5, -math.inf]]


def expected_whitening(vectors: list[list[float]], count_copies: bool = False) -> tuple:
    """Return the fit sample count, deviations, whitened vectors and explained variance ratios."""
    num_dims = max(map(len, vectors))
    quantized = [
        (*(math.floor(256 * x) for x in vec), *[0] * (num_dims - len(vec)))
        for vec in vectors
    ]
    samples = np.array(quantized if count_copies else sorted(set(quantized)))
    deviations = ((len(samples) * np.array(quantized) - samples.sum(axis=0)) ** 2).sum(
        axis=1
    )
    _, sigma, components = np.linalg.svd(
        samples - samples.mean(axis=0), full_matrices=False
    )
    components *= np.sign(
        components[np.arange(len(components)), np.abs(components).argmax(axis=1)]
    )[:, None]
    whitened = (
        (quantized - samples.mean(axis=0))
        @ components[:4].T
        / sigma[:4]
        * math.sqrt(len(samples))
    )
    return (
        len(samples),
        deviations.tolist(),
        whitened,
        (sigma**2 / (sigma**2).sum())[:4].tolist(),
    )


def embeddings(spark, data):
    conflicting_columns = (
        f"'mine' AS {name}"
        for name in "x size weight copies whitened fingerprint".split()
    )
    return create_df(spark, EMBEDDINGS, data).selectExpr("*", *conflicting_columns)


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_matches_numpy_reference(
    spark, tiny_batches, as_if_large, count_copies
):
    rng = np.random.default_rng(0)
    # Use a large offset, where multiplying before centring would lose most of the precision.
    vectors = (rng.normal(size=(80, 6)) @ rng.normal(size=(6, 6)) + 1e6).tolist()
    vectors += [vectors[0]] * 60 + [[x + 1e-9 for x in vectors[1]]]
    data = [*enumerate(vectors), *enumerate(INVALID_VECTORS, 1000)]
    result = whiten_embeddings(embeddings(spark, data), count_copies=count_copies)
    count, deviations, whitened, explained = expected_whitening(vectors, count_copies)

    ids, copies, actual_deviations, actual_whitened = zip(*rows(result.rows))
    assert ids == tuple(range(141)) and copies[:3] == (61, 2, 1)
    assert (result.model.count, list(actual_deviations)) == (count, deviations)
    assert np.array(actual_whitened) == pytest.approx(whitened, abs=1e-8)
    assert (
        result.model.explained == pytest.approx(explained)
        and result.identity_error < 1e-10
    )
    transformed = rows(
        embeddings(spark, data).select("vec_id", result.model.transform("embedding"))
    )
    assert np.array([row[1] for row in transformed[:141]]) == pytest.approx(
        whitened, abs=1e-8
    )
    assert [row[1] for row in transformed[141:]] == [None] * len(INVALID_VECTORS)


def test_pads_short_vectors_and_keeps_null_and_duplicate_ids(spark):
    data = [
        (1, []),
        (1, []),
        (None, [0.0, 0.001]),
        (2, [1.0]),
        (3, [1.0, 0.0]),
        (4, [0.0, 2.0]),
    ]
    result = whiten_embeddings(embeddings(spark, data))
    assert rows(result.rows, "vec_id", "copies") == [
        *[(None, 3), (1, 3), (1, 3)],
        *[(2, 2), (3, 2), (4, 1)],
    ]
    assert result.model.sums == [256, 512] and result.identity_error < 1e-12


def test_handles_equal_and_zero_variances(spark):
    square = [[a, b, 5.0, 0.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0)]
    result = whiten_embeddings(embeddings(spark, enumerate(square)))
    actual = np.array([row["whitened"] for row in collect_dicts(result.rows)])
    assert actual.T @ actual / 4 == pytest.approx(np.diag([1, 1, 0, 0]))
    assert (
        result.model.explained.tolist() == [0.5, 0.5, 0, 0]
        and result.identity_error < 1e-12
    )


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        (INVALID_VECTORS, []),
        ([[]], [(0, [])]),
        ([[3.0, 4.0]], [(0, [0, 0])]),
        ([[1e30], [-1e30]], [(None, [-1]), (None, [1])]),
    ],
)
def test_handles_degenerate_inputs(spark, vectors, expected):
    result = whiten_embeddings(embeddings(spark, enumerate(vectors)))
    assert (
        rows(result.rows, "deviation", "whitened") == expected
        and result.identity_error == 0
    )


def test_rejects_too_many_dimensions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="3 entries"):
        whiten_embeddings(embeddings(spark, [(1, [1.0, 2.0, 3.0])]))
