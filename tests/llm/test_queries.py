"""Tests for the predefined queries on sample corpora."""

import hashlib
import os
import zlib
from collections import Counter
from itertools import accumulate
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.test_pii import expected_pattern_spans
from tests.llm.test_quality_rules import BASE_COLUMNS, expected_base_metrics
from tests.llm.test_token_files import expected_token_ids
from tests.llm.test_whitening import expected_whitening
from tests.support import create_arrow_table, assert_matches_sql, collect_dicts, rows
from tidemark.llm import queries
from tidemark.llm.corpus import DOCUMENTS, EMBEDDINGS, LABELS


def column(folder: str, table, column_name: str) -> dict:
    return dict(
        sorted(
            (row["doc_id"], row[column_name]) for row in collect_dicts(folder, table)
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.deduplicated_lines,
        queries.best_matching_documents,
    ],
)
def test_query_matches_sql(spark, small_dir, query):
    sql = getattr(queries, f"{query.__name__.upper()}_SQL")
    assert_matches_sql(query(spark, small_dir), small_dir, sql)


def test_quality_verdicts(spark, sample_dir):
    texts = column(sample_dir, DOCUMENTS, "text")
    labels = column(sample_dir, LABELS, "quality")
    results = collect_dicts(queries.quality_verdicts(spark, sample_dir))
    for row in results:
        assert tuple(row[name] for name in BASE_COLUMNS[1:]) == expected_base_metrics(
            texts[row["doc_id"]]
        )
        assert row["base_failed"] == (
            row["n_words"] < max(50, 2 * row["n_repeat_words"])
        )
        assert not (row["base_failed"] and row["kept"])
    eval_rows = [
        row for row in results if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert mean(row["kept"] == labels[row["doc_id"]] for row in eval_rows) > 0.97


def test_personal_data(spark, sample_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.personal_data(spark, sample_dir))
    }
    texts = column(sample_dir, DOCUMENTS, "text")
    false_positives = 0
    assert rows_by_id.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans, row = [
            ":".join(map(str, span)) for span in expected_pattern_spans(text)
        ], rows_by_id[doc_id]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
        assert [span for span in row["spans"].split(",") if span in spans] == spans
        false_positives += bool(row["spans"] and not spans)
    assert false_positives <= len(texts) / 200


def test_whitened_embeddings(spark, sample_dir):
    vectors = sorted(
        (row["vec_id"], row["embedding"])
        for row in collect_dicts(sample_dir, EMBEDDINGS)
    )
    count, deviations, whitened, explained_variance = expected_whitening(
        [vector for _, vector in vectors]
    )
    result_df = queries.whitened_embeddings(spark, sample_dir)
    actual = (
        np.array(rows(result_df), object)
        .reshape(len(vectors), 4, -1)
        .transpose(2, 0, 1)
    )
    assert (actual[1] == [1, 2, 3, 4]).all() and (actual[2] == count).all()
    assert (actual[3].T == deviations).all()
    assert actual[4].astype(float) == pytest.approx(whitened, abs=1e-9)
    assert (
        actual[5][0].tolist() == pytest.approx(explained_variance)
        and actual[6].max() < 1e-12
    )


def test_stored_token_ids(spark, small_dir):
    texts = column(small_dir, DOCUMENTS, "text")
    encoded = expected_token_ids(queries.default_encoder(), texts.values())
    lengths = list(map(len, encoded))
    checksums = (zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in encoded)
    expected = list(zip(texts, accumulate(lengths, initial=0), lengths, checksums))
    assert rows(queries.stored_token_ids(spark, small_dir)) == expected


@pytest.mark.parametrize(
    "query, predicted, table, truth, least",
    [
        (queries.document_languages, "lang_pred", DOCUMENTS, "lang", 0.97),
        (queries.quality_scores, "predicted", LABELS, "quality", 0.95),
        (queries.toxicity_scores, "predicted", LABELS, "toxic", 0.9),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, predicted, table, truth, least):
    labels = column(sample_dir, table, truth)
    held_out = collect_dicts(query(spark, sample_dir).filter("held_out"))
    is_correct = [
        row[predicted] == labels[row["doc_id"]]
        for row in held_out
        if row["doc_id"] in labels
    ]
    assert len(is_correct) > 50 and mean(is_correct) >= least


@pytest.fixture(scope="module")
def toxic_outcomes(spark) -> Counter:
    """Count held-out (label, prediction) pairs. Only sf0.1 has enough toxic texts per language."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = column(data_dir, LABELS, "toxic")
    held_out = collect_dicts(
        queries.toxicity_scores(spark, data_dir).filter("held_out")
    )
    return Counter((labels.get(row["doc_id"]), row["predicted"]) for row in held_out)


def test_toxicity_recall(toxic_outcomes):
    assert toxic_outcomes[1, 1] >= 0.9 * (toxic_outcomes[1, 1] + toxic_outcomes[1, 0])


def test_toxicity_precision(toxic_outcomes):
    assert toxic_outcomes[1, 1] >= 0.9 * (toxic_outcomes[1, 1] + toxic_outcomes[0, 1])


@pytest.mark.parametrize(
    "query",
    [queries.document_languages, queries.quality_scores, queries.toxicity_scores],
)
def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path, query):
    expected = rows(query(spark, small_dir))
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in expected if is_held_out}
    label_corruptions = {
        DOCUMENTS: lambda row: {"lang": "xx"},
        LABELS: lambda row: {"quality": 1 - row["quality"], "toxic": 1 - row["toxic"]},
    }
    for table, corrupt_labels in label_corruptions.items():
        original_rows = collect_dicts(small_dir, table)
        corrupted_rows = [
            row | corrupt_labels(row) if row["doc_id"] in held_out_ids else row
            for row in original_rows
        ]
        pq.write_table(
            create_arrow_table(table, corrupted_rows), table.path_in(tmp_path)
        )
    assert held_out_ids and rows(query(spark, str(tmp_path))) == expected


def test_exact_duplicates_share_a_cluster(spark, small_dir):
    texts = column(small_dir, DOCUMENTS, "text")
    cluster_ids = dict(
        rows(queries.near_duplicate_classes(spark, small_dir), "doc_id", "class_id")
    )
    assert cluster_ids.keys() == texts.keys()
    assert len({(texts[n], cluster_ids[n]) for n in texts}) == len({*texts.values()})


def test_packed_sequences_preserve_token_count(spark, small_dir):
    encoded = expected_token_ids(
        queries.default_encoder(), column(small_dir, DOCUMENTS, "text").values()
    )
    token_counts = rows(queries.packed_sequences(spark, small_dir), "n_tokens")
    assert sum(count for (count,) in token_counts) == sum(map(len, encoded))
