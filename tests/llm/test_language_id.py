"""Tests for language identification: Kneser-Ney reference entropies, accuracy and rejection."""

import math
import random
import re
import string
from collections import Counter

import pytest

from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    evaluate_column,
    documents,
    generate_text,
)
from tidemark.llm.language_id import fit_language_identifier

TRAINING_ROWS = [
    (seed, generate_text(60, seed, lang), lang)
    for lang in SYLLABLES
    for seed in range(60)
]


@pytest.fixture(scope="module")
def identifier(spark):
    labelled_edge_cases = [
        (None, None, "aa"),
        (1, "", "bb"),
        (2, "1 2 3", "dd"),
        TRAINING_ROWS[0],
    ]
    return fit_language_identifier(
        documents(spark, TRAINING_ROWS + EDGE_CASE_ROWS + labelled_edge_cases)
    )


def ngrams(text: str, order: int) -> list[str]:
    padded = " " * (order - 1) + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def kneser_ney_entropy(training_texts: list[str], text: str, order: int = 3) -> float:
    counts_by_order = [
        Counter(gram for doc in training_texts for gram in ngrams(doc, order))
    ]
    for _ in range(order - 1):
        counts_by_order.insert(0, Counter(gram[1:] for gram in counts_by_order[0]))
    bits = 0
    for gram in ngrams(text, order):
        probability = 2.0 ** -(62 // order)
        for length, counts in enumerate(counts_by_order, 1):
            count_of_counts = Counter(counts.values())
            discount = (count_of_counts[1] + 1) / (
                count_of_counts[1] + 2 * count_of_counts[2] + 2
            )
            if context_counts := [
                n for other, n in counts.items() if other[:-1] == gram[-length:-1]
            ]:
                discounted_count = max(counts[gram[-length:]] - discount, 0)
                probability = (
                    discounted_count + discount * len(context_counts) * probability
                ) / sum(context_counts)
        bits -= math.log2(probability)
    return bits / len(ngrams(text, order))


@pytest.mark.parametrize("order", [3, 4])
def test_entropies_match_kneser_ney_reference(spark, order):
    training_texts = [generate_text(20, seed, "cc") for seed in range(12)] + [
        "É, oi! X"
    ]
    texts = [generate_text(15, "new", "cc"), " Zebra 7 éé!", "a"]
    model = fit_language_identifier(
        documents(spark, [(0, t, "cc") for t in training_texts]), order
    )
    actual = [
        entropy
        for (entropy,) in evaluate_column(
            spark, model.entropies("text"), enumerate(texts)
        )
    ]
    assert actual == pytest.approx(
        [kneser_ney_entropy(training_texts, text, order) for text in texts]
    )


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    known = [
        (0, generate_text(5, f"new{seed}", lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    unknown = [(0, "пример текста на другом языке"), (0, "wyzzyp dwpf jjgz pdwyf")]
    predictions = evaluate_column(spark, identifier.predict("text"), known + unknown)
    assert [pred["lang"] for pred in predictions[: len(known)]] == [
        lang for *_, lang in known
    ]
    assert [pred["rejected"] for pred in predictions] == [False] * len(known) + [
        True
    ] * 2


def test_handles_edge_case_rows(spark, identifier):
    for (_, text), pred in zip(
        EDGE_CASE_ROWS,
        evaluate_column(spark, identifier.predict("text"), EDGE_CASE_ROWS),
    ):
        if any(map(str.isalpha, text or "")):
            assert pred["lang"] in SYLLABLES and 0.3 < pred["score"] <= 1
        else:
            assert pred == {
                "lang": "und",
                "score": 0,
                "entropy": None,
                "rejected": True,
            }


def test_breaks_ties_by_language_code(spark):
    relabelled_rows = [
        (seed, text, "ab") for seed, text, lang in TRAINING_ROWS if lang == "bb"
    ]
    model = fit_language_identifier(documents(spark, TRAINING_ROWS + relabelled_rows))
    (pred,) = evaluate_column(
        spark, model.predict("text"), [(0, generate_text(30, "new", "bb"))]
    )
    assert (pred["lang"], pred["score"]) == ("ab", pytest.approx(0.5))


def test_rare_language_model_is_unaffected_by_class_imbalance(spark):
    # Random letters simulate a language with a very large number of distinct n-grams.
    random_text = "".join(
        random.Random(0).choices(string.ascii_lowercase + "   ", k=3_000)
    )
    texts_by_lang = {
        "cc": [generate_text(8, seed, "cc") for seed in range(3)],
        "zz": [random_text] * 50,
    }
    docs = documents(
        spark,
        [(0, text, lang) for lang in texts_by_lang for text in texts_by_lang[lang]],
    )
    model = fit_language_identifier(docs, order=3)
    rows = list(enumerate([generate_text(10, "new", "cc"), random_text[:40]]))
    predictions = evaluate_column(spark, model.predict("text"), rows)
    assert [(pred["lang"], pred["rejected"]) for pred in predictions] == [
        ("cc", False),
        ("zz", False),
    ]
    for (_, text), actual in zip(
        rows, evaluate_column(spark, model.entropies("text"), rows)
    ):
        assert actual == pytest.approx(
            [kneser_ney_entropy(texts, text) for texts in texts_by_lang.values()]
        )


def test_predictions_are_independent_of_model_sharding(spark, monkeypatch):
    docs = documents(spark, TRAINING_ROWS)
    rows = TRAINING_ROWS[::20] + EDGE_CASE_ROWS
    expected = evaluate_column(
        spark, fit_language_identifier(docs).predict("text"), rows
    )
    monkeypatch.setattr("tidemark.llm.language_id._SHARD_ENTRIES", 7)
    model = fit_language_identifier(docs)
    assert all(len(model.models[lang]) > 20 for lang in SYLLABLES)
    assert evaluate_column(spark, model.predict("text"), rows) == expected


def test_rejects_unknown_languages_with_few_training_texts(spark):
    docs = documents(spark, TRAINING_ROWS[:62] + TRAINING_ROWS[-1:])
    model = fit_language_identifier(docs)
    assert set(model.limits) == set(SYLLABLES)
    rows = [(0, generate_text(60, "new", lang)) for lang in SYLLABLES] + [
        (0, "пример текста")
    ]
    predictions = evaluate_column(spark, model.predict("text"), rows)
    assert [pred["rejected"] for pred in predictions] == [False, False, False, True]


def test_mislabelled_rows_do_not_increase_rejection_threshold(spark, identifier):
    # Synthetic label noise: a text in one language labelled as another.
    mislabelled_rows = [(0, generate_text(60, "wrong0", "cc"), "bb")]
    model = fit_language_identifier(documents(spark, TRAINING_ROWS + mislabelled_rows))
    assert model.limits["bb"] <= identifier.limits["bb"]


def test_text_is_undetermined_but_not_rejected_without_labels(spark):
    model = fit_language_identifier(documents(spark, [(1, "some text", None)]))
    (pred,) = evaluate_column(spark, model.predict("text"), [(1, "some text")])
    assert (pred["lang"], pred["rejected"]) == ("und", False)
