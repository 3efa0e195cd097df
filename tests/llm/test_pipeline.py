"""Tests that each pipeline stage handles its injected test cases and preserves all other rows."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.made_up import LONG_TEXT, documents, generate_text
from tests.support import create_arrow_table, collect_dicts, rows
from tidemark.llm.corpus import BENCHMARK, DOCUMENTS
from tidemark.sources.scratch import materialize


def test_each_stage_applies_its_transformation(spark, tmp_path):
    footer = generate_text(12, "footer")
    benchmark_text = generate_text(15, "item")
    pq.write_table(
        create_arrow_table(BENCHMARK, [(1, benchmark_text)]),
        BENCHMARK.path_in(tmp_path),
    )
    clean_rows = [(n, f"{generate_text(70, n)}\n{footer}", "aa") for n in range(50)]
    clean_rows += [(n, generate_text(70, n, "bb"), "bb") for n in range(50, 90)]
    clean_rows += [(None, generate_text(70, "nameless"), None), (90, LONG_TEXT, "aa")]
    dropped_by_stage = {
        "language_id": [
            (100, None, "aa"),
            (101, ""),
            (102, "1 2", "bb"),
            (103, "чужой язык"),
        ],
        "line_dedup": [],
        "near_dedup": [
            clean_rows[60],
            (110, clean_rows[61][1], "bb"),
            (111, generate_text(72, 62, "bb"), "bb"),
        ],
        "decontamination": [
            (120, f"{generate_text(40, 'leak')} {benchmark_text}", "aa")
        ],
    }
    records = clean_rows + [
        row for dropped_rows in dropped_by_stage.values() for row in dropped_rows
    ]
    docs_df = documents(spark, records).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        for row in dropped_by_stage[name]:
            records.remove(row)
        assert docs_df.dtypes == input_dtypes
        assert rows(docs_df, "doc_id", "key") == rows(
            documents(spark, records), "doc_id", "key"
        )

    remaining_rows = collect_dicts(docs_df)
    assert [row["doc_id"] for row in remaining_rows if footer in row["text"]] == [49]
    assert all(row["n_chars"] == len(row["text"]) for row in remaining_rows)
    sequences = collect_dicts(packing_stage(spark, docs_df, str(tmp_path)))
    assert {doc_id for row in sequences for doc_id in row["doc_ids"]} == {
        row[0] for row in clean_rows
    }


def test_multiline_near_duplicates_leave_one_intact_document(spark):
    lines = [generate_text(12, f"line{n}") for n in range(20)]
    texts = [
        "\n".join([*lines[:n], f"edited {lines[n]}", *lines[n + 1 :]]) for n in range(6)
    ]
    short_docs = [
        (
            10 + n,
            f"{generate_text(30, 'header')}\nown {n}\n{generate_text(30, 'footer')}",
        )
        for n in range(5)
    ]
    docs_df = documents(spark, [*enumerate(texts), *short_docs])
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = materialize(stage(spark, docs_df, ""))
    assert rows(docs_df, "doc_id") == [(5,), *((doc_id,) for doc_id, _ in short_docs)]
    assert rows(docs_df, "doc_id", "text")[0] == (5, texts[5])


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    for table in (DOCUMENTS, BENCHMARK):
        pq.write_table(create_arrow_table(table, []), table.path_in(tmp_path))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_job_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    pq.write_table(
        create_arrow_table(DOCUMENTS, [(1,), (2,), (3,)]), DOCUMENTS.path_in(tmp_path)
    )
    conditions = ["doc_id > 1", "raise_error(string(doc_id)) IS NULL", "doc_id < 3"]

    def apply_next_filter(spark, docs_df, input_dir):
        return docs_df.filter(conditions.pop(0))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", apply_next_filter), ("second", apply_next_filter)],
    )
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.write_stages(spark, input_dir, output_dir)
    stage_paths = corpus_pipeline.write_stages(spark, input_dir, output_dir)
    assert [
        rows(spark.read.parquet(path), "doc_id") for path in stage_paths.values()
    ] == [
        [(2,), (3,)],
        [(2,)],
    ]
    assert corpus_pipeline.write_stages(spark, input_dir, output_dir) == stage_paths
    with pytest.raises(FileExistsError):
        corpus_pipeline.write_stages(spark, str(tmp_path / "other"), output_dir)
