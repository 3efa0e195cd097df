"""Test PII patterns against regexes, CRF inference against enumeration, and tagging on unseen text.

All names, addresses and numbers in these tests are synthetic.
"""

import itertools
import re
import time
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    evaluate_column,
    documents,
    generate_text,
)
from tests.support import create_df, sort_rows, explain_plan, rows
from tidemark.llm.pii import find_pii, fit_pii_tagger, redact_pii
from tidemark.llm.pii_examples import insert_mentions
from tidemark.llm.pii_patterns import PATTERN_KINDS, match_patterns
from tidemark.llm.random_field import UNLABELLED, Graph, RandomField
from tidemark.llm.skip_chain import OUTSIDE, Tokens


def expected_pattern_spans(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card(value: str) -> bool:
        luhn_terms = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
        )

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = (
    "a é _ . @ @b.c + +1 ( - 0 7 255 256 .1 1.2.3 555-0132 4111111111111111 😀".split()
    + [" "]
)


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
@settings(max_examples=300, deadline=None)
def test_pattern_spans_match_reference_regexes(texts):
    actual = sorted(zip(*match_patterns(pa.array(texts))))
    expected = [
        (n, *span)
        for n, text in enumerate(texts)
        for span in expected_pattern_spans(text)
    ]
    assert [(n, PATTERN_KINDS[kind], *span) for n, kind, *span in actual] == expected


def test_matching_takes_linear_time_on_repetitive_input():
    suffix = " a@b.example 1.2.3.4"
    start_time = time.process_time()
    texts = [
        fragment * 200_000 + suffix for fragment in ("x", "7", "@b.c ", "+1( ", "999.")
    ]
    assert np.bincount(match_patterns(pa.array(texts)).owners).tolist() == [2] * 5
    assert time.process_time() - start_time < 10


def _build_random_field(edges: list[list[tuple]]) -> tuple[RandomField, Graph, dict]:
    """Return a small random field, its graph, and the exact probability of every labelling."""
    rng = np.random.default_rng(0)
    features = np.arange(6, dtype=np.uint64)
    weights = rng.normal(size=(7, 3))
    costs = rng.uniform(size=(2, 3, 3)) * (1 - np.eye(3))
    unnormalized_probs = {
        labels: np.exp(
            sum(weights[token, label] for token, label in enumerate(labels))
            - sum(
                cost[labels[a], labels[b]]
                for cost, edge_group in zip(costs, edges)
                for a, b in edge_group
            )
        )
        for labels in itertools.product([2], *[range(3)] * 5)
    }
    observed_labels = np.array([2, *[UNLABELLED] * 5])
    graph = Graph(
        features[None],
        observed_labels,
        [np.array(edge_group).T for edge_group in edges],
        loop_free=1,
    )
    normalizer = sum(unnormalized_probs.values())
    exact_probs = {
        labels: value / normalizer for labels, value in unnormalized_probs.items()
    }
    return (
        RandomField(pa.array(features), weights, costs, sweeps=10),
        graph,
        exact_probs,
    )


TREE_EDGES = [[(0, 1), (1, 2), (3, 4), (4, 5)], [(1, 4)]]
CYCLIC_EDGES = [[(0, 1), (1, 2), (2, 3), (3, 4), (4, 5)], [(1, 4), (2, 5)]]


@pytest.mark.parametrize("edges, tolerance", [(TREE_EDGES, 1e-9), (CYCLIC_EDGES, 0.01)])
def test_marginals_match_exact_enumeration(edges, tolerance):
    crf, graph, exact_probs = _build_random_field(edges)
    expected = sum(p * np.eye(3)[:, labels] for labels, p in exact_probs.items())
    assert crf.marginals(graph) == pytest.approx(expected, abs=tolerance)


def test_gradients_equal_observed_minus_expected_counts():
    crf, graph, exact_probs = _build_random_field(TREE_EDGES)

    def count_label_pairs(labels: tuple) -> np.ndarray:
        one_hot = np.eye(3)[:, labels]
        return np.array(
            [one_hot[:, src] @ one_hot[:, dst].T for src, dst in graph.edges]
        )

    true_labels = (2, 0, 1, 1, 0, 2)
    weight_grad, cost_grad = crf.gradients(graph, np.array(true_labels))
    assert weight_grad[:6] == pytest.approx(
        np.eye(3)[list(true_labels)] - crf.marginals(graph).T
    )
    assert cost_grad == pytest.approx(
        sum(p * count_label_pairs(labels) for labels, p in exact_probs.items())
        - count_label_pairs(true_labels)
    )


def test_skip_edges_stay_within_documents_and_grow_linearly():
    tokens = Tokens(pa.array(["Okafor 5550132 " * 1_000, "Okafor 5550132"]))
    src, dst = np.hstack(tokens.skip_chain(np.full(2_002, OUTSIDE)).edges)
    assert (tokens.owners[src] == tokens.owners[dst]).all() and len(src) < 4 * 2_002


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [
        (
            n,
            f"{generate_text(40, n).capitalize()}. {generate_text(30, -n).capitalize()}.",
        )
        for n in range(200)
    ]
    return fit_pii_tagger(documents(spark, texts + EDGE_CASE_ROWS))


@pytest.mark.parametrize(
    "introduction, echo, tag",
    [
        ("jane.okafor@mail.example", "Jane Okafor", "[NAME]"),
        ("Dr. Lindqvist", "Lindqvist", "[NAME]"),
        ("+1 (415) 555-0132", "555-0132", "[PHONE]"),
        ("+1 (415) 555-0132", "4155550132", "[PHONE]"),
        ("4539578763621486", "4539578763621487", "[CARD]"),
        ("4539 5787 6362 1486", "1486", "[CARD]"),
        ("192.0.2.17", "192[.]0[.]2[.]17", "[IP]"),
    ],
)
def test_ambiguous_mention_is_redacted_only_with_explicit_mention_in_document(
    spark, tagger, introduction, echo, tag
):
    ambiguous_text = " ".join(f"{generate_text(200, n)} {echo} then" for n in range(8))
    texts = [(1, f"{ambiguous_text} see {introduction} and"), (2, ambiguous_text)]
    with_context, without_context = evaluate_column(
        spark, tagger.redacted("text"), texts
    )
    assert (
        with_context.startswith(ambiguous_text.replace(echo, tag))
        and without_context == ambiguous_text
    )


def test_precision_and_recall_on_unseen_mentions(spark, tagger):
    rng = Random("unseen")
    texts, true_spans = zip(
        *(
            insert_mentions(generate_text(150, f"unseen{n}"), [], rng)
            for n in range(100)
        )
    )
    predicted_spans = evaluate_column(spark, tagger.spans("text"), enumerate(texts))
    hits = [
        (n, s["kind"], s["end"], s["matched"])
        for n, spans in enumerate(predicted_spans)
        for s in spans
    ]
    model_hits, pattern_hits = (
        {hit[:3] for hit in hits if hit[3] == is_matched}
        for is_matched in (False, True)
    )
    expected = {
        (n, s.kind, s.end) for n, spans in enumerate(true_spans) for s in spans
    } - pattern_hits
    assert len(model_hits & expected) > 0.95 * len(model_hits) and len(
        model_hits & expected
    ) > 0.9 * len(expected)


def test_edge_case_rows_pass_through_without_shuffle(spark, tagger):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert rows(redact_pii(docs_df, tagger)) == rows(docs_df)
    assert rows(find_pii(docs_df, tagger)) == sort_rows(
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert "Exchange" not in explain_plan(find_pii(docs_df, tagger))
    assert rows(find_pii(documents(spark, []), tagger)) == []


def test_offsets_count_code_points_and_overlaps_get_one_tag(spark, tagger):
    text = f"😀 ask Lindqvist {LONG_TEXT} or Mr. Lindqvist at root@192.0.2.1."
    (spans,) = evaluate_column(spark, tagger.spans("text"), [(1, text)])
    assert [(span["kind"], text[span["start"] : span["end"]]) for span in spans] == [
        *[("email", "root@192.0.2.1"), ("ip", "192.0.2.1")],
        *[("name", "Lindqvist")] * 2,
    ]
    assert evaluate_column(spark, tagger.redacted("text"), [(1, text)])[0].endswith(
        "[NAME] at [EMAIL]."
    )


def test_tagger_learns_new_entity_type_from_annotations(spark):
    def make_badge_example(n: int) -> tuple:
        prefix = f"{generate_text(20, n)} badge "
        number = str(1_000_000 + 7919 * n)
        annotations = [
            ("badge", len(prefix), len(prefix) + 7),
            ("badge", 0, 9_999),
            (None, 0, 1),
            None,
        ]
        return (
            f"{prefix}{number} {generate_text(20, -n)} item {9_000_000 - 4801 * n} too",
            annotations,
        )

    schema = "text string, notes array<struct<kind string, start int, end int>>"
    tagger = fit_pii_tagger(
        create_df(spark, schema, [*map(make_badge_example, range(60)), (None, None)]),
        "notes",
    )
    texts = [(1, "show badge 7654321 here"), (2, "show item 7654321 here")]
    redacted = evaluate_column(spark, tagger.redacted("text"), texts)
    assert redacted == ["show badge [BADGE] here", "show item 7654321 here"]
