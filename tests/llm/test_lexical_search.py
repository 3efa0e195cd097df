"""Tests for streaming BM25 search against brute-force scoring of every item-document pair."""

import math
import re
from collections import Counter, defaultdict

import pytest

from tests.event_log import measured
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)
from tests.support import create_df, sort_rows, rows
from tidemark.llm import lexical_search
from tidemark.llm.corpus import BENCHMARK
from tidemark.llm.lexical_search import BM25Config, search_documents


def terms(text: str | None) -> Counter:
    pattern = rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return Counter(re.findall(pattern, (text or "").encode().lower()))


def expected_rankings(
    docs: list[tuple], items: list[tuple], config: BM25Config
) -> list[tuple]:
    doc_term_counts = [(doc_id, terms(text)) for doc_id, text in docs if terms(text)]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    num_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id] |= set(terms(text))

    def bm25_score(counts: Counter, query_terms: set) -> int:
        length_norm = (
            100
            - config.b_percent
            + config.b_percent * counts.total() * num_docs // total_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * counts[term]
                // (1000 * counts[term] + config.k1_tenths * length_norm)
            )
            for term in query_terms & counts.keys()
        )

    hits = []
    for item_id, query_terms in terms_by_item.items():
        scored = [
            (doc_id, score)
            for doc_id, counts in doc_term_counts
            if (score := bm25_score(counts, query_terms))
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        hits += [
            (item_id, rank, *hit) for rank, hit in enumerate(scored[: config.top], 1)
        ]
    return sort_rows(hits)


def create_benchmark_df(spark, items):
    return create_df(spark, BENCHMARK, items).selectExpr(
        "*", *(f"0 AS {name}" for name in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize(
    "ranking, block_bytes", [(BM25Config(), 1 << 20), (BM25Config(3, 12, 100), 4_000)]
)
def test_rankings_match_reference(spark, tiny_batches, ranking, block_bytes):
    docs = [(n, generate_text(5 + n % 60, n)) for n in range(120)]
    docs += [
        (n, "Tied words, TIED") for n in [*range(230, 200, -1), None, -5]
    ] + EDGE_CASE_ROWS
    items = [(n, generate_text(20, f"item{n}")) for n in range(20)]
    items += [(20, "tied"), (21, None), (22, "..."), (23, "unheard"), (24, LONG_TEXT)]
    items += [
        (25, "ünï😀côde"),
        (26, "Ünï😀côde"),
        (26, "46"),
        (None, generate_text(30, "nameless")),
    ]
    result_df = search_documents(
        documents(spark, docs), create_benchmark_df(spark, items), ranking, block_bytes
    )
    assert rows(result_df) == expected_rankings(docs, items, ranking)


def test_term_in_every_document_scores_zero_in_large_corpus(spark):
    docs_df = documents(
        spark, [(n, "common rare" if n == 7 else "common") for n in range(1_000)]
    )
    result_df = search_documents(
        docs_df, create_benchmark_df(spark, [(1, "common"), (2, "common rare")])
    )
    assert rows(result_df, "item_id", "doc_id") == [(2, 7)]


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1,)], [(1, "a")])]
)
def test_empty_input_returns_no_rows(spark, docs, items):
    result_df = search_documents(
        documents(spark, docs), create_benchmark_df(spark, items)
    )
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and rows(result_df) == []
    )


def test_blocks_are_bounded_and_contain_each_item_once(spark):
    items_df = create_benchmark_df(
        spark, [(n, generate_text(20, n)) for n in range(30)]
    )
    blocks = [
        block["item_id"].to_pylist()
        for block in lexical_search._blocks(items_df, 3_000)
    ]
    assert sorted(sum(blocks, [])) == list(range(30)) and max(map(len, blocks)) <= 9


def test_shuffle_size_is_independent_of_corpus_size(spark):
    def count_shuffled_rows(num_docs: int) -> int:
        docs_df = spark.range(0, num_docs, numPartitions=2).selectExpr(
            "id AS doc_id", "id % 7 AS text"
        )
        with measured(spark) as metrics:
            search_documents(
                docs_df, create_benchmark_df(spark, [(1, "1 2"), (2, "3")])
            )
        return metrics.shuffled_rows

    assert count_shuffled_rows(200) == count_shuffled_rows(20_000)
