"""A supervised text classifier on learned subword embeddings (Joulin et al., 2017).

Every word, word bigram and within-word character n-gram is hashed to an embedding. A text is
represented by the mean of its embeddings, which a softmax layer maps to class probabilities. The
embeddings and the softmax layer are trained jointly by stochastic gradient descent.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tidemark.llm.batches import to_list_array, apply_text_udf, slice_text_columns
from tidemark.llm.sampling import Sample, sample_labelled_texts
from tidemark.llm.words import (
    WHITESPACE_WORD_PATTERN,
    STRIDE,
    Words,
    to_code_points,
    build_translation_table,
)

_WORD_BYTES = build_translation_table(WHITESPACE_WORD_PATTERN, fold_case=False)
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Hashes words, word bigrams and character n-grams into ``2**bucket_bits`` buckets.

    Case and punctuation are preserved, and an n-gram may include the spaces around its word. A
    bigram's hash is the difference of its word hashes, so all bigrams of two identical words share
    one embedding.
    """

    shortest: int = 3
    longest: int = 5
    bucket_bits: int = 18

    def occurrences(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(text indices, buckets)`` for words, bigrams and each character n-gram length."""
        words = Words(texts, _WORD_BYTES)
        yield words.owners, self._bucket(words.hashes)
        bigram_starts = np.flatnonzero(words.left > 1)
        yield words.owners[bigram_starts], self._bucket(
            np.diff(words.hashes)[bigram_starts]
        )
        code_points, offsets = to_code_points(texts)
        code_points = np.maximum(np.concatenate([[0], code_points]), ord(" ")).astype(
            np.uint64
        )
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        hashes = code_points * STRIDE
        within_word = np.ones(len(code_points), bool)
        for length in range(2, self.longest + 1):
            hashes = (
                (hashes ^ (hashes >> 32))[:-1] + code_points[length - 1 :]
            ) * STRIDE
            within_word = within_word[:-1]
            if length >= self.shortest:
                yield text_indices[length - 2 :][within_word], self._bucket(
                    hashes[within_word]
                )
            within_word = within_word & (code_points[length - 1 :] != ord(" "))

    def bags(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        for rows in slice_text_columns(texts, limit=_SLICE_BYTES):
            packed = [
                (text_indices << self.bucket_bits) | buckets
                for text_indices, buckets in self.occurrences(texts[rows])
            ]
            packed, counts = np.unique(np.concatenate(packed), return_counts=True)
            buckets = (packed & ((1 << self.bucket_bits) - 1)).astype(np.int32)
            splits = np.searchsorted(
                packed >> self.bucket_bits, np.arange(1, rows.stop - rows.start)
            )
            for text_buckets, text_counts in zip(
                np.split(buckets, splits), np.split(counts, splits)
            ):
                yield text_buckets, (text_counts / max(text_counts.sum(), 1)).astype(
                    np.float32
                )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.bucket_bits)).view(np.int64)


@dataclass(frozen=True)
class SubwordClassifier:
    """A softmax classifier over mean-pooled embeddings, with one embedding per hash bucket."""

    subwords: SubwordFeaturizer
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, text: Column | str) -> Column:
        """Return an array column of class probabilities. Null or empty texts use only the bias.

        Texts are never truncated, and identical texts get identical results. Mean pooling and the
        output layer commute, so tasks only need the product of the two matrices.
        """
        logits = np.ascontiguousarray((self.embeddings @ self.output).T)
        predict_fn = partial(
            _predict_probabilities,
            subwords=self.subwords,
            logits=logits,
            bias=self.bias,
        )
        return apply_text_udf(predict_fn, "array<double>", text, limit=_SLICE_BYTES)


def fit_subword_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    num_classes: int = 2,
    subwords: SubwordFeaturizer = SubwordFeaturizer(),
    embedding_dim: int = 16,
    epochs: int = 4,
    learning_rate: float = 0.3,
    max_rows: int = 6_000,
    max_bytes: int = 16 << 20,
    seed: int = 0,
) -> SubwordClassifier:
    """Train a classifier to predict ``label_col`` from text, joining the inputs on ``doc_id``.

    Training uses a sample of at most ``max_rows`` texts and ``max_bytes``; see
    ``sample_labelled_texts`` for how nulls, ties and duplicate rows are handled. Other columns are
    ignored. Training is deterministic. With no examples, all classes are equally likely.
    """
    rng = np.random.default_rng(seed)
    classifier = SubwordClassifier(
        subwords,
        embeddings=np.zeros((1 << subwords.bucket_bits, embedding_dim), np.float32),
        output=rng.normal(
            0, embedding_dim**-0.5, (embedding_dim, num_classes)
        ).astype(np.float32),
        bias=np.zeros(num_classes, np.float32),
    )
    sample = sample_labelled_texts(
        docs, labels, label_col, num_classes, max_rows, max_bytes
    )
    order = np.concatenate([rng.permutation(len(sample.labels)) for _ in range(epochs)])
    _run_sgd(classifier, sample, order, learning_rate)
    return classifier


def _run_sgd(
    model: SubwordClassifier, sample: Sample, order: np.ndarray, initial_lr: float
):
    """Update ``model`` in place with one SGD step per example index in ``order``.

    The learning rate decays linearly to zero. Embedding updates are scaled so that the mean
    embedding moves equally far for long and short texts.
    """
    embeddings = model.embeddings
    output = model.output
    bias = model.bias
    bags = list(model.subwords.bags(sample.texts))
    for example_idx, lr in zip(
        order, np.linspace(initial_lr, 0, len(order), endpoint=False)
    ):
        buckets, freqs = bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = freqs @ vectors
        error = _softmax(mean_embedding @ output + bias)
        error[sample.labels[example_idx]] -= 1
        error *= lr * sample.weights[example_idx]
        embeddings[buckets] = vectors - np.outer(
            freqs / (freqs @ freqs), output @ error
        )
        output -= np.outer(mean_embedding, error)
        bias -= error


def _predict_probabilities(
    texts: pa.Array, subwords: SubwordFeaturizer, logits: np.ndarray, bias: np.ndarray
) -> pa.Array:
    logit_sums = np.zeros((len(bias), len(texts)))
    feature_counts = np.zeros(len(texts))
    for text_indices, buckets in subwords.occurrences(texts):
        feature_counts += np.bincount(text_indices, minlength=len(texts))
        for class_sums, bucket_logits in zip(logit_sums, logits):
            class_sums += np.bincount(text_indices, bucket_logits[buckets], len(texts))
    probs = _softmax((logit_sums / np.maximum(feature_counts, 1)).T + bias)
    return to_list_array(
        probs.reshape(-1), np.repeat(np.arange(len(texts)), len(bias)), len(texts)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
