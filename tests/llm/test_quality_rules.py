"""Tests for text metrics against plain Python and for the label model against known accuracies."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text, generate_words
from tests.support import create_df, sort_rows, explain_plan, collect_dicts, rows
from tidemark.llm.quality_rules import (
    BAD,
    LabelModel,
    Rule,
    fit_label_model,
    score_quality,
    compute_text_metrics,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def expected_base_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"(?a)\S+", text)
    lines = [line for line in text.split("\n") if re.search(r"(?a)\S", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(spark):
    texts = [
        "a a a a",
        "a b c x a b c",
        "a b",
        "<😀>\n \n<😀>\n \n<😀> ",
        "ha " * 50_000,
    ]
    records = [*enumerate(texts), *EDGE_CASE_ROWS]
    metrics_df = compute_text_metrics(documents(spark, records))
    assert rows(metrics_df, *BASE_COLUMNS) == sort_rows(
        (n, *expected_base_metrics(t)) for n, t in records
    )
    assert not re.search("Exchange|Python", explain_plan(metrics_df))
    assert explain_plan(metrics_df).count("sort_array(") == 3


def test_accuracies_are_recovered_without_labels(spark):
    rng = random.Random(0)
    accuracies = [0.95, 0.85, 0.7, 0.6]

    def simulate_votes(true_label: int) -> tuple:
        noisy_votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(vote * (rng.random() < 0.8) for vote in noisy_votes)

    votes = [simulate_votes(1 if rng.random() < 0.7 else -1) for _ in range(20_000)]
    rules = [Rule(name, f"{name} < 0", f"{name} > 0") for name in "abcd"]
    model = fit_label_model(
        create_df(spark, "a int, b int, c int, d int", votes), rules
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


def test_posterior_matches_bayes_rule(spark):
    rules = tuple(Rule(name, f"{name} < 0", f"{name} > 0") for name in "abc")
    model = LabelModel(rules, 0.7, (0.9, 0.8, 0.6), (0.95, 0.55, 0.7))
    votes_df = create_df(spark, "a int, b int, c int", product((-1, 0, 1), repeat=3))
    for *votes, posterior in rows(votes_df.select("*", model.posterior())):
        joint_good, joint_bad = 0.7, 0.3
        for vote, good_accuracy, bad_accuracy in zip(
            votes, model.accuracy_on_good, model.accuracy_on_bad
        ):
            joint_good *= {1: good_accuracy, 0: 1, -1: 1 - good_accuracy}[vote]
            joint_bad *= {1: 1 - bad_accuracy, 0: 1, -1: bad_accuracy}[vote]
        assert posterior == pytest.approx(joint_good / (joint_good + joint_bad))


def test_fit_logs_warning_when_not_converged(spark, monkeypatch, caplog):
    monkeypatch.setattr("tidemark.llm.quality_rules._MAX_ITERATIONS", 1)
    fit_label_model(
        create_df(spark, "a int", [(-1,)] * 9), [Rule("a", "a < 0", "a > 0")]
    )
    assert "not settled" in caplog.text


def test_rejects_low_quality_text_but_tolerates_one_failed_rule(spark):
    good_docs = [(seed, generate_text(80, seed)) for seed in range(60)] + [
        (60, generate_text(80, 60).upper())
    ]
    # Deliberately corrupted prose.
    bad_docs = [
        (100 + n, ("### ", " | ")[n % 2].join(generate_words(80, n))) for n in range(12)
    ]
    scored_rows = collect_dicts(
        score_quality(documents(spark, good_docs + bad_docs + EDGE_CASE_ROWS))
    )
    assert len(scored_rows) == len(good_docs + bad_docs + EDGE_CASE_ROWS)
    rows_by_id = {row["doc_id"]: row for row in scored_rows}
    assert all(rows_by_id[doc_id]["good"] for doc_id, _ in good_docs)
    assert rows_by_id[60]["votes"]["capitals"] == BAD
    assert not any(rows_by_id[doc_id]["good"] for doc_id, _ in bad_docs)
    assert [rows_by_id[doc_id]["p_good"] for doc_id in (900, 901, 902)] == [0, 0, 0]
