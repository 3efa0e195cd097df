"""Score toxicity by compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Every window of a text
is compressed with both, and its *gain* is the number of bytes the toxic dictionary saves. For each
of several gain thresholds, the feature is the maximum number of windows reaching it in any passage,
so surrounding benign text never dilutes a toxic passage. Logistic regression maps these features
to a probability. It is calibrated on out-of-fold features, so every example can be used both for
calibration and for training the final dictionaries.

Labels apply to whole texts, and most windows are benign even in a toxic text. The toxic dictionary
is therefore trained only on windows that are far more frequent in toxic than in non-toxic texts.
"""

import math
import random
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame

from tidemark.errors import TidemarkError
from tidemark.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    apply_text_udf,
    to_bytes_and_offsets,
)
from tidemark.llm.sampling import Sample, sample_labelled_texts
from tidemark.llm.words import PLAIN_WORD_PATTERN, build_translation_table

_WORD_BYTES = build_translation_table(PLAIN_WORD_PATTERN)
# Use large slices: windows repeat, and each distinct window is compressed only once per slice.
_SLICE_BYTES = 8 << 20
_GAIN_THRESHOLDS = 6
_PASSAGE_WINDOWS = 200
_FOLDS = 3
_RIDGE, _MAX_STEPS, _TOLERANCE = 0.3, 200, 1e-9

# A window is discriminative if it or one of its stems reaches this lift (toxic over non-toxic
# frequency) and this log-likelihood ratio, in nats.
_MIN_LIFT, _MIN_EVIDENCE = 10, 7
_STEM_BYTES = (5, 6, 7)
# Zstandard's trainer needs far more text than the dictionary holds, so small inputs are repeated.
_MIN_TRAINING_WINDOWS = 200_000
_WINDOWS_PER_SAMPLE = 16
# Cap the dictionary size: the trainer fills spare capacity with copies of the most frequent
# windows, which would make the compressor miss rare ones because its match search is limited.
_ROOM_PER_BYTE, _MIN_DICTIONARY_BYTES = 4, 1_024
_LEVEL = 9
# Zstandard stores tiny inputs uncompressed. Trailing zero padding makes compression worthwhile.
_PADDING = "\0" * 32


@dataclass(frozen=True)
class CompressionDictionaries:
    """The toxic and non-toxic dictionaries, and their window size in words."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return features per text: a has-words flag and log1p(max passage hits) per threshold."""
        text_indices, windows = _sliding_windows(texts, self.window_words)
        encoded = windows.dictionary_encode()
        gains = self.gains(encoded.dictionary)[encoded.indices.to_numpy()]
        max_counts = np.zeros((len(texts), _GAIN_THRESHOLDS))
        for threshold, max_per_text in enumerate(max_counts.T, 1):
            hits = np.flatnonzero(gains >= threshold)
            positions = hits + text_indices[hits] * _PASSAGE_WINDOWS
            passage_counts = np.searchsorted(
                positions, positions + _PASSAGE_WINDOWS
            ) - np.arange(len(hits))
            np.maximum.at(max_per_text, text_indices[hits], passage_counts)
        return np.column_stack(
            [np.bincount(text_indices, minlength=len(texts)) > 0, np.log1p(max_counts)]
        )

    def gains(self, windows: pa.Array) -> np.ndarray:
        """Batch-compress the windows and return the bytes the toxic dictionary saves on each."""
        if not len(windows):
            return np.zeros(0, np.int64)
        data, offsets = to_bytes_and_offsets(
            pc.binary_join_element_wise("", windows, _PADDING, " ")
        )
        segments = np.column_stack([offsets[:-1], np.diff(offsets)]).tobytes()
        buffer = zstandard.BufferWithSegments(data, segments)
        non_toxic_sizes, toxic_sizes = (
            np.fromiter(
                map(
                    len, _build_compressor(dictionary).multi_compress_to_buffer(buffer)
                ),
                np.int64,
            )
            for dictionary in (self.ordinary, self.toxic)
        )
        return non_toxic_sizes - toxic_sizes


@dataclass(frozen=True)
class ToxicityScorer:
    """A toxicity model made up of compression dictionaries and calibrated feature weights."""

    dictionaries: CompressionDictionaries
    weights: np.ndarray

    def probability(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, or 0 if it is null or has no words.

        Texts are never truncated. Scores are deterministic, and extending a text never lowers them.
        """
        return apply_text_udf(self._probability, "double", text, limit=_SLICE_BYTES)

    def _probability(self, texts: pa.Array) -> pa.Array:
        features = self.dictionaries.evidence(texts)
        is_scorable = features.any(axis=1) & self.weights.any()
        return pa.array(is_scorable * _sigmoid((features * self.weights).sum(axis=1)))


def fit_toxicity_scorer(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    window_words: int = 1,
    dictionary_bytes: int = 110_000,
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
) -> ToxicityScorer:
    """Fit a scorer on texts whose ``doc_id`` has a ``label_col`` of 1 (toxic) or 0 in ``labels``.

    Training samples at most ``max_rows`` texts and ``max_bytes``; see ``sample_labelled_texts`` for
    how nulls, ties and duplicate rows are handled. Other columns are ignored. Training is
    deterministic, and with no examples every text scores 0. Windows slide one word at a time and
    ignore case and punctuation. Longer windows capture phrases, but their benign words add noise to
    the gain. Dictionary size grows with the distinct windows, up to ``dictionary_bytes``.
    """
    sample = sample_labelled_texts(docs, labels, label_col, 2, max_rows, max_bytes)
    return _fit_scorer(sample, window_words, dictionary_bytes)


def _fit_scorer(
    sample: Sample, window_words: int, dictionary_bytes: int
) -> ToxicityScorer:
    folds = np.zeros(len(sample.labels), int)
    folds[np.argsort(sample.labels, kind="stable")] = np.arange(len(folds)) % _FOLDS

    def count_doc_frequencies(fold: int, label: int) -> Counter:
        texts = sample.texts.filter((folds == fold) & (sample.labels == label))
        text_indices, windows = _sliding_windows(texts, window_words)
        encoded = windows.dictionary_encode()
        window_text_pairs = np.unique(
            encoded.indices.to_numpy().astype(np.int64) * len(folds) + text_indices
        )
        distinct_windows = encoded.dictionary.cast(pa.binary()).to_pylist()
        return Counter(
            dict(
                zip(
                    distinct_windows,
                    np.bincount(window_text_pairs // len(folds)).tolist(),
                )
            )
        )

    def train_dictionaries(
        fold_counts: Sequence[tuple[Counter, Counter]],
    ) -> CompressionDictionaries:
        non_toxic, toxic = (
            sum(class_counts, Counter()) for class_counts in zip(*fold_counts)
        )
        return CompressionDictionaries(
            _train_dictionary(
                _select_toxic_windows(toxic, non_toxic), dictionary_bytes
            ),
            _train_dictionary(non_toxic, dictionary_bytes),
            window_words,
        )

    fold_counts = [
        (count_doc_frequencies(fold, 0), count_doc_frequencies(fold, 1))
        for fold in range(_FOLDS)
    ]
    features = np.zeros((len(folds), 1 + _GAIN_THRESHOLDS))
    for fold in range(_FOLDS):
        fold_dictionaries = train_dictionaries(
            fold_counts[:fold] + fold_counts[fold + 1 :]
        )
        features[folds == fold] = fold_dictionaries.evidence(
            sample.texts.filter(folds == fold)
        )
    return ToxicityScorer(
        train_dictionaries(fold_counts),
        _calibrate(features, sample.labels, sample.weights),
    )


def _sliding_windows(texts: pa.Array, size: int) -> tuple[np.ndarray, pa.Array]:
    """Return the text index and the window starting at each word, truncated at the text's end."""
    data, offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
    normalized = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
    tokens = pc.ascii_split_whitespace(
        to_binary_array(normalized, offsets).view(pa.string())
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    words = tokens.flatten().filter(is_word)
    text_ends = sizes_to_offsets(np.bincount(text_indices))[text_indices + 1]
    next_words = []
    for step in range(1, size):
        positions = np.arange(len(words)) + step
        next_words.append(words.take(pa.array(positions, mask=positions >= text_ends)))
    return text_indices, pc.binary_join_element_wise(
        words, *next_words, " ", null_handling="skip"
    )


def _select_toxic_windows(toxic: Counter, non_toxic: Counter) -> dict[bytes, int]:
    """Given document frequencies per class, return the counts of windows that indicate toxicity."""
    prior_odds = (toxic.total() + 1) / (non_toxic.total() + 1)

    def is_discriminative(toxic_count: int, non_toxic_count: int) -> bool:
        if toxic_count < _MIN_LIFT * prior_odds * non_toxic_count:
            return False
        expected_non_toxic = (toxic_count + non_toxic_count) / (1 + prior_odds)
        count_pairs = (toxic_count, expected_non_toxic * prior_odds), (
            non_toxic_count,
            expected_non_toxic,
        )
        return (
            sum(n * math.log(n / expected) for n, expected in count_pairs if n)
            >= _MIN_EVIDENCE
        )

    selected = {
        window: n
        for window, n in toxic.items()
        if is_discriminative(n, non_toxic[window])
    }
    for size in _STEM_BYTES:
        toxic_stems, non_toxic_stems = _stem_counts(toxic, size), _stem_counts(
            non_toxic, size
        )
        stems = {
            stem
            for stem, n in toxic_stems.items()
            if is_discriminative(n, non_toxic_stems[stem])
        }
        selected |= {window: n for window, n in toxic.items() if window[:size] in stems}
    return selected


def _stem_counts(window_counts: Counter, size: int) -> Counter:
    """Aggregate counts by prefix, since individual word forms may be too rare to be significant."""
    stems = Counter()
    for window, n in window_counts.items():
        stems[window[:size]] += n
    return stems


def _train_dictionary(counts: dict[bytes, int], max_size: int) -> bytes:
    """Train a dictionary on windows weighted by count. Empty input yields an empty dictionary."""
    if not counts:
        return b""
    content_bytes = sum(len(window) + 1 for window in counts)
    size = max(min(max_size, _ROOM_PER_BYTE * content_bytes), _MIN_DICTIONARY_BYTES)
    windows = [window for window, count in sorted(counts.items()) for _ in range(count)]
    windows *= math.ceil(_MIN_TRAINING_WINDOWS / len(windows))
    random.Random(0).shuffle(windows)
    samples = [
        b" %b " % b" ".join(batch) for batch in batched(windows, _WINDOWS_PER_SAMPLE)
    ]
    return zstandard.train_dictionary(size, samples, k=64, d=6, level=_LEVEL).as_bytes()


@lru_cache(maxsize=2)
def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=64,
        dict_size=len(dictionary),
        min_match=4,
        write_dict_id=False,
    )
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compression_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=compression_dict, compression_params=parameters
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit logistic weights, non-negative except for the intercept, so no window lowers a score."""
    is_active = np.ones(features.shape[1], bool)
    while (
        weights := _fit_logistic_regression(
            features * is_active, labels, sample_weights
        )
    )[1:].min() < 0:
        is_active[1 + weights[1:].argmin()] = False
    return weights


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with a bounded step size."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - labels)) + _RIDGE * weights
        )
        hessian = (features.T * sample_weights * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        if np.linalg.norm(step) < _TOLERANCE:
            return weights
        weights -= step / max(np.linalg.norm(step), 1)
    raise TidemarkError(
        f"The toxicity calibration has not settled in {_MAX_STEPS} steps."
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
