"""Tests for streaming line deduplication against an in-memory reference implementation."""

import random
from collections import defaultdict

import pytest

from tests.event_log import measured
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_padded_documents,
    documents,
    generate_text,
)
from tests.support import sort_rows, collect_dicts, rows
from tidemark.llm.line_dedup import drop_repeated_lines, compute_keep_bitmaps


def expected_deduplicated_rows(
    records: list[tuple], min_chars: int, min_documents: int
) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    for doc_id, text in records:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((-1 if doc_id is None else doc_id, text))

    def should_keep(line: str, doc_id: int | None) -> bool:
        matching_docs = docs_by_line[normalize(line)]
        below_threshold = (
            len(normalize(line)) < min_chars or len(matching_docs) < min_documents
        )
        return below_threshold or max(matching_docs)[0] == doc_id

    return sort_rows(
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(line, doc_id)
            ),
        )
        for doc_id, text in records
    )


@pytest.mark.parametrize("min_chars, min_documents", [(40, 5), (1, 2)])
def test_deduplicated_lines_match_reference(
    spark, tiny_batches, min_chars, min_documents
):
    rng = random.Random(0)
    line_pool = [
        "é" * 40,
        "É" * 40,
        "😀" * 39,
        "",
        *(generate_text(12, seed) for seed in range(120)),
    ]
    boilerplate = generate_text(12, "everywhere")

    def generate_document() -> str:
        lines = [
            *rng.choices(line_pool, k=6),
            *[boilerplate, f"\t{boilerplate.upper()}\r"] * 8,
        ]
        return "\n".join(rng.sample(lines, len(lines)))

    records = [(n, generate_document()) for n in [*range(90), None]]
    records += [
        *EDGE_CASE_ROWS,
        *records[:9],
        (91, boilerplate),
        (92, f"{boilerplate}\n{boilerplate}\n"),
    ]
    docs_df = documents(spark, records)
    deduplicated_df = drop_repeated_lines(docs_df, min_chars, min_documents)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == expected_deduplicated_rows(
        records, min_chars, min_documents
    )


def test_keep_bitmaps_are_run_length_encoded(spark):
    docs_df = documents(spark, [(1, "a\nb\nSAME\nsame\nc\nsame"), (2, "same")])
    bitmaps = {
        row["key"]["doc_id"]: row
        for row in collect_dicts(compute_keep_bitmaps(docs_df, 1, 2))
    }
    assert bitmaps[1]["keep"] == [{"start": 0, "length": 2}, {"start": 4, "length": 1}]
    assert [(bitmaps[n]["n_lines"], bitmaps[n]["n_dropped"]) for n in (1, 2)] == [
        (6, 3),
        (1, 0),
    ]


def test_only_modified_rows_are_shuffled(spark, as_if_large):
    records = [
        (n, f"{generate_text(12, n)}\n{generate_text(12, 'shared' if n < 11 else -n)}")
        for n in range(100)
    ]
    with measured(spark) as metrics:
        assert (
            len(rows(drop_repeated_lines(create_padded_documents(spark, records))))
            == 100
        )
    assert 10 * 20_000 < metrics.shuffled_bytes < 15 * 20_000
