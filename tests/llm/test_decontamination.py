"""Tests comparing the filtered decontamination join with a brute-force sliding-window search."""

import math
import random
import re

import pytest

from tests.event_log import measured
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_padded_documents,
    documents,
    generate_text,
    generate_words,
)
from tests.support import create_df, sort_rows, collect_dicts, rows
from tidemark.llm.corpus import BENCHMARK
from tidemark.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def window_matches(window: list, candidate: list, overlap: OverlapConfig) -> bool:
    width = min(overlap.shingle_words, len(window))
    offsets = range(len(window) - width + 1)
    tolerance = len(offsets) - math.ceil(len(offsets) * overlap.containment)
    num_missing = sum(
        all(
            window[a : a + width] != candidate[b : b + width]
            for b in offsets
            if abs(a - b) <= tolerance
        )
        for a in offsets
    )
    return num_missing <= tolerance


def expected_contamination(
    text: str | None, items: list[tuple], overlap: OverlapConfig
) -> tuple:
    doc_words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        size = min(len(item_words), overlap.window_words)
        for item_start in range(
            len(item_words) - size + 1 if set(item_words).intersection(doc_words) else 0
        ):
            for doc_start in range(len(doc_words) - size + 1):
                if window_matches(
                    item_words[item_start : item_start + size],
                    doc_words[doc_start : doc_start + size],
                    overlap,
                ):
                    matched_positions.update(range(doc_start, doc_start + size))
                    matched_item_ids.add(item_id)
    return len(doc_words), len(matched_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize("overlap", [OverlapConfig(), OverlapConfig(9, 2, 0.75)])
def test_contamination_matches_brute_force_search(spark, as_if_large, overlap):
    def generate_repetitive_text(count: int, seed) -> str:
        return " ".join(
            random.Random(seed).choices(["p", "q", "É"], [4, 4, 1], k=count)
        )

    item_words = generate_words(25, "item", "bb")
    items = [(n, generate_repetitive_text(n, n)) for n in (4, 5, 7, 10, 14)] + [
        (1, "Lone!"),
        (2, None),
        (3, "?"),
    ]
    items += [(20, " ".join(item_words))] * 2 + [
        (21, " ".join(item_words[5:])),
        (None, "no id here"),
    ]
    texts = [
        *(generate_repetitive_text(3 * n, -n) for n in range(16)),
        *[f"{generate_text(5, 1)} " + ",\n".join(item_words[3:16])] * 8,
        " ".join(item_words[:9]),
        " ".join(
            [*item_words[:6], "changed", *item_words[7:12], "added", *item_words[12:]]
        ),
        "lone_LONE lonely, No-Id-Here",
    ]
    doc_rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, "lone"),
        (950, "lone"),
        (950, "lone"),
    ]
    result_df = find_contamination(
        documents(spark, doc_rows), create_df(spark, BENCHMARK, items), overlap
    )
    expected = sort_rows(
        (doc_id, *expected_contamination(text, items, overlap))
        for doc_id, text in doc_rows
    )
    assert rows(result_df.drop("spans")) == expected


def test_finds_contamination_at_end_of_long_text(spark):
    docs = documents(spark, [(1, f"{LONG_TEXT} {generate_text(11, 0, 'bb')}")])
    item_text = generate_text(30, 0, "bb")
    (row,) = collect_dicts(
        find_contamination(docs, create_df(spark, BENCHMARK, [(7, item_text)]))
    )
    assert row["spans"] == [
        {"start": start, "end": start + 10} for start in (200_000, 200_001)
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, [(1, "two words")]), create_df(spark, BENCHMARK, [])
    )
    assert rows(result_df) == [(1, 2, 0, [], [])]


def test_clean_rows_are_not_shuffled(spark, as_if_large):
    docs = create_padded_documents(
        spark, [(n, generate_text(20, n)) for n in range(100)]
    )
    benchmark_df = create_df(
        spark, BENCHMARK, [(n, generate_text(12, n)) for n in range(10)]
    )
    with measured(spark) as metrics:
        clean_rows = rows(drop_contaminated(docs, benchmark_df))
    assert [row[0] for row in clean_rows] == list(
        range(10, 100)
    ) and metrics.shuffled_bytes < 15 * 20_000
