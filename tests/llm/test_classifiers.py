"""Tests for training data sampling and classifier accuracy on held-out texts."""

import random
import re
import string
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    evaluate_column,
    documents,
    generate_text,
    generate_words,
)
from tests.support import create_df
from tidemark.errors import TidemarkError
from tidemark.llm import toxicity
from tidemark.llm.quality_classifier import SubwordFeaturizer, fit_subword_classifier
from tidemark.llm.sampling import sample_labelled_texts
from tidemark.llm.toxicity import fit_toxicity_scorer

LABELS_SCHEMA = "doc_id bigint, mark int"
EDGE_CASE_LABELS = [
    (900, 0),
    (901, None),
    (None, 1),
    (907, 0),
    (907, 0),
    (903, 7),
    (5000, 1),
]
# Fictional insults.
TOXIC_WORDS = ["grumblewort", "snarflepod", "blighthog", "dreckwit", "fuzzbrain"]


def garbled(seed) -> str:
    """Generate text corrupted with symbols or repeated words."""
    words = generate_words(60, seed)
    repeated_words = [word for word in words[:6] for _ in range(10)]
    return random.Random(seed).choice(["$$$ ".join(words), " ".join(repeated_words)])


def insulting(seed) -> str:
    words = generate_words(100, seed)
    rng = random.Random(seed)
    for toxic_word in rng.choices(TOXIC_WORDS, k=3):
        words.insert(rng.randrange(100), toxic_word)
    return " ".join(words)


def create_training_data(spark, generate_positive):
    texts = [
        (n, generate_positive(n) if n % 4 == 0 else generate_text(90, n))
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)]
    return (
        documents(spark, texts + EDGE_CASE_ROWS),
        create_df(spark, LABELS_SCHEMA, labels + EDGE_CASE_LABELS),
        "mark",
    )


def assert_separates_classes(spark, score_col, generate_positive) -> dict:
    test_rows = [(0, generate_positive(n)) for n in range(300, 330)]
    test_rows += [(0, generate_text(90, n)) for n in range(330, 360)]
    scores = evaluate_column(spark, score_col, test_rows + EDGE_CASE_ROWS)
    assert [score >= 0.3 for score in scores[:60]] == [True] * 30 + [False] * 30
    assert all(0 <= score <= 1 for score in scores)
    assert len(set(zip(EDGE_CASE_ROWS, scores[60:]))) == len(set(EDGE_CASE_ROWS))
    return dict(zip((doc_id for doc_id, _ in EDGE_CASE_ROWS), scores[60:]))


def test_sample_is_bounded_and_reweighted(spark):
    docs, labels, label_col = create_training_data(spark, garbled)
    sample = sample_labelled_texts(
        docs, labels, label_col, classes=2, max_rows=60, max_bytes=20_000
    )
    assert 20 < len(sample.texts) < 60
    assert sum(map(len, sample.texts.to_pylist())) <= 20_000
    assert (sample.weights * sample.labels).mean() == pytest.approx(60 / 242)
    repartitioned_sample = sample_labelled_texts(
        docs.repartition(5), labels, label_col, 2, 60, 20_000
    )
    assert repartitioned_sample.texts == sample.texts


def test_subword_classifier(spark):
    score_col = fit_subword_classifier(
        *create_training_data(spark, garbled)
    ).probabilities("text")[1]
    scores = assert_separates_classes(spark, score_col, garbled)
    assert scores[900] == scores[901] == scores[902]
    assert scores[905] < 0.3


def test_subword_classifier_matches_reference_features_and_sgd(spark):
    def featurize(text: str) -> dict:
        words = text.split()
        features = Counter(("word", word) for word in words)
        features.update(
            ("pair", a, b) if a != b else "doubled" for a, b in zip(words, words[1:])
        )
        for padded in (f" {word} " for word in words):
            for size in (3, 4, 5):
                features.update(
                    padded[i : i + size] for i in range(len(padded) - size + 1)
                )
        return {
            feature: count / features.total() for feature, count in features.items()
        }

    def forward(text: str) -> tuple[np.ndarray, np.ndarray]:
        hidden = sum(
            freq * embeddings[feature] for feature, freq in featurize(text).items()
        )
        exp_logits = np.exp(hidden @ weights + bias)
        return hidden, exp_logits / exp_logits.sum()

    texts = [
        (n, f"{generate_text(4, n, 'bb' if n % 3 else 'cc')} so so") for n in range(12)
    ]
    examples = documents(spark, texts), create_df(
        spark, LABELS_SCHEMA, [(n, n % 3 // 2) for n in range(12)]
    )
    # Use enough buckets to avoid hash collisions between these features.
    model = fit_subword_classifier(
        *examples, "mark", 2, SubwordFeaturizer(bucket_bits=22), 2, epochs=2
    )

    sample = sample_labelled_texts(*examples, "mark", 2, 99, 9_999)
    rng = np.random.default_rng(0)
    embeddings, weights, bias = (
        defaultdict(lambda: np.zeros(2)),
        rng.normal(0, 0.5**0.5, (2, 2)),
        0,
    )
    for step, index in enumerate([*rng.permutation(12), *rng.permutation(12)]):
        text, learning_rate = sample.texts[index].as_py(), 0.3 * (1 - step / 24)
        hidden, predicted = forward(text)
        error = learning_rate * (predicted - np.eye(2)[sample.labels[index]])
        squared_norm = sum(freq**2 for freq in featurize(text).values())
        for feature, freq in featurize(text).items():
            embeddings[feature] -= freq / squared_norm * (weights @ error)
        weights, bias = weights - np.outer(hidden, error), bias - error
    actual = evaluate_column(spark, model.probabilities("text"), texts)
    assert np.array(actual) == pytest.approx(
        np.array([forward(t)[1] for _, t in texts]), abs=1e-4
    )


@pytest.fixture(scope="module")
def scorer(spark):
    return fit_toxicity_scorer(*create_training_data(spark, insulting))


@pytest.mark.parametrize("window_words", [1, 3])
def test_toxicity_evidence_matches_per_window_compression(scorer, window_words):
    dictionaries = replace(scorer.dictionaries, window_words=window_words)
    toxic, ordinary = map(
        toxicity._build_compressor, (dictionaries.toxic, dictionaries.ordinary)
    )

    def compute_evidence(text: str) -> list[float]:
        words = re.findall(rb"[a-z0-9\x80-\xff]+", text.lower().encode())
        windows = (b" ".join(words[i : i + window_words]) for i in range(len(words)))
        padded = [b" %b %b" % (window, bytes(32)) for window in windows]
        gains = np.array(
            [len(ordinary.compress(w)) - len(toxic.compress(w)) for w in padded]
        )
        passages = [gains[i : i + 200] for i in range(len(gains) + 1)]
        max_counts = (
            max((passage >= min_gain).sum() for passage in passages)
            for min_gain in range(1, 7)
        )
        return [bool(words), *map(np.log1p, max_counts)]

    texts = [
        "",
        "DRECKWIT!",
        "...",
        "É dreckwit",
        ". ".join(map(insulting, range(500, 505))),
    ]
    expected = np.array([compute_evidence(text) for text in texts])
    assert dictionaries.evidence(pa.array(texts)) == pytest.approx(expected)


def test_benign_text_does_not_dilute_toxicity_score(spark, scorer):
    seeds = range(300, 310)
    texts = [
        (n, f"{insulting(n)} {generate_text(extra_words, -n)}")
        for extra_words in (0, 2_000)
        for n in seeds
    ]
    scores = np.reshape(
        evaluate_column(spark, scorer.probability("text"), texts), (2, -1)
    )
    assert (scores[1] >= scores[0]).all() and scores.min() >= 0.3


def test_dictionary_grows_with_distinct_windows_up_to_size_limit():
    def get_size(num_windows: int) -> int:
        letter_lists = (
            random.Random(n).choices(string.ascii_lowercase, k=9)
            for n in range(num_windows)
        )
        counts = {"".join(letters).encode(): 5 for letters in letter_lists}
        return len(toxicity._train_dictionary(counts, 20_000))

    assert get_size(1) <= 1_024 < get_size(100) <= 4_000 < get_size(5_000) <= 20_000


def test_calibration_raises_if_not_converged(monkeypatch):
    monkeypatch.setattr(toxicity, "_MAX_STEPS", 1)
    with pytest.raises(TidemarkError, match="not settled"):
        toxicity._calibrate(np.eye(2), np.array([0, 1]), np.ones(2))


def test_toxicity_scorer(spark, scorer):
    score_col = scorer.probability("text")
    scores = assert_separates_classes(spark, score_col, insulting)
    assert scores[900] == scores[901] == scores[902] == 0
    toxic_suffix = " ".join(TOXIC_WORDS * 200).upper()
    (score_with_suffix,) = evaluate_column(
        spark, score_col, [(0, f"{LONG_TEXT} {toxic_suffix}")]
    )
    assert scores[905] < 0.3 <= score_with_suffix


def test_learns_rare_toxic_words_across_examples(spark):
    # Fictional insults, each appearing in only six of the sixty toxic examples.
    rare_words = [
        "".join(random.Random(n).choices(string.ascii_lowercase, k=11))
        for n in range(10)
    ]
    examples = create_training_data(
        spark, lambda seed: f"{insulting(seed)} {rare_words[seed // 4 % 10]}"
    )
    score_col = fit_toxicity_scorer(*examples).probability("text")
    test_rows = [
        (0, f"{word} {generate_text(100, word)} {word} {word}") for word in rare_words
    ]
    assert min(evaluate_column(spark, score_col, test_rows)) >= 0.3
    assert (
        max(
            evaluate_column(
                spark, score_col, [(0, generate_text(100, word)) for word in rare_words]
            )
        )
        < 0.3
    )


def test_scores_are_neutral_without_labels(spark):
    unlabelled_data = (
        documents(spark, [(1, "text")]),
        create_df(spark, LABELS_SCHEMA, []),
        "mark",
    )
    probabilities = fit_subword_classifier(*unlabelled_data).probabilities("text")
    assert evaluate_column(spark, probabilities, [(1, "text")]) == [[0.5, 0.5]]
    assert evaluate_column(
        spark, fit_toxicity_scorer(*unlabelled_data).probability("text"), [(1, "text")]
    ) == [0]
