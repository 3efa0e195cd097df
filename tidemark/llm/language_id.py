"""Language identification with interpolated Kneser-Ney character models.

Text is normalized to lowercase letters and marks, with each run of other characters collapsed to a
single space. An n-gram hash packs its character hashes into one integer, so a bit mask gives its
suffix and a shift gives its context. Spark counts the n-grams of all labelled texts and stores the
smoothed estimates in sorted hash arrays, without pruning. Tasks search these arrays in place (see
``shards``), so the cost of scoring a text is nearly independent of model size.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    apply_text_udf,
    to_struct_array,
    release_memory,
    slice_text_columns,
)
from tidemark.llm.corpus import whole_text
from tidemark.llm.shards import mapped, write_shards
from tidemark.llm.words import to_code_points
from tidemark.sources.scratch import materialize

UNDETERMINED = "und"

_SLICE_BYTES = 2 << 20
_SHARD_ENTRIES = 250_000
_NUM_FOLDS = 8
# Counts and probabilities have one column per held-out fold. The last column uses all the data.
_HELD_OUT_FOLDS = range(_NUM_FOLDS + 1)
_COUNT_COLUMNS = [f"n{k}" for k in _HELD_OUT_FOLDS]
_STEPS_PER_BIT = 20
# The entropy quantile of foreign texts that represents those closest to a language.
_FOREIGN_ENTROPY_QUANTILE = 0.05


class _Shard(NamedTuple):
    """Location of the n-grams from ``first`` to ``last`` for one language and order."""

    order: int
    first: int
    last: int
    uri: str


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and the cross-entropy thresholds above which they reject a text.

    ``left_out`` is the fold held out from training. By default, no fold is held out.
    """

    order: int
    models: dict[str, list[_Shard]]
    limits: dict[str, float] = field(default_factory=dict)
    left_out: int = _NUM_FOLDS

    def predict(self, text: Column | str) -> Column:
        """Predict the language as a struct of ``lang``, ``score``, ``entropy`` and ``rejected``.

        ``lang`` is the language with the lowest ``entropy`` in bits per character, with ties broken
        by name. ``score`` is its posterior probability, and ``rejected`` is true if the entropy
        exceeds its threshold. Null texts and texts without letters are ``und``, score 0 and are
        rejected. If there are no models, other texts are also ``und`` but are not rejected.
        """
        result_type = (
            "struct<lang string, score double, entropy double, rejected boolean>"
        )
        return apply_text_udf(self._predict, result_type, text, limit=_SLICE_BYTES)

    def entropies(self, text: Column | str) -> Column:
        """Return bits per character under each of ``models``; empty for a text without letters."""
        return apply_text_udf(
            self._entropies, "array<double>", text, limit=_SLICE_BYTES
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        bits, lengths = self._code_lengths(texts)
        languages = [*self.models, UNDETERMINED]
        is_scored = (lengths > 0) & bool(self.models)
        bits = np.column_stack([bits, np.where(is_scored, np.inf, -1)])
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        entropy = min_bits / np.maximum(lengths, 1)
        thresholds = np.array(
            [self.limits.get(language, np.inf) for language in languages]
        )
        return to_struct_array(
            lang=pa.array(languages).take(best_idx),
            score=is_scored / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            entropy=pa.array(entropy, mask=~is_scored),
            rejected=(lengths == 0) | (entropy > thresholds[best_idx]),
        )

    def _entropies(self, texts: pa.Array) -> pa.Array:
        bits, lengths = self._code_lengths(texts)
        nonempty = np.flatnonzero(lengths)
        entropies = bits[nonempty] / lengths[nonempty, None]
        return to_list_array(
            entropies.reshape(-1), np.repeat(nonempty, len(self.models)), len(texts)
        )

    def _code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits per language, and its character count."""
        ngrams, lengths = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        nonempty = np.flatnonzero(lengths)
        starts = sizes_to_offsets(lengths)[nonempty]
        width = _bits_per_character(self.order)
        suffixes = [
            np.unique(distinct & ((1 << width * length) - 1), return_inverse=True)
            for length in range(1, self.order + 1)
        ]
        bits = np.zeros((len(texts), len(self.models)))
        for column, language in enumerate(self.models):
            terms = self._terms(language, [hashes for hashes, _ in suffixes])
            probability = np.full(len(distinct), 2.0**-width)
            for (_, suffix_idx), discounted_probs, backoffs in zip(suffixes, *terms):
                probability = (
                    discounted_probs[suffix_idx] + backoffs[suffix_idx] * probability
                )
            bits[nonempty, column] = np.add.reduceat(
                (-np.log2(probability))[indices], starts
            )
        return bits, lengths

    def _terms(
        self, language: str, ngrams_by_order: list[np.ndarray]
    ) -> tuple[list, list]:
        """Look up discounted probabilities and backoff weights for the n-grams of each order."""
        width = _bits_per_character(self.order)
        probs = [np.zeros(len(ngrams)) for ngrams in ngrams_by_order]
        backoffs = [np.ones(len(ngrams)) for ngrams in ngrams_by_order]
        prob_col = f"probability{self.left_out}"
        backoff_col = f"backoff{self.left_out}"
        for order, first, last, uri in self.models[language]:
            # Select the requested n-grams whose context may be in this shard.
            bounds = first >> width << width, (last >> width) + 1 << width
            span = slice(*np.searchsorted(ngrams_by_order[order - 1], bounds))
            if not len(ngrams := ngrams_by_order[order - 1][span]):
                continue
            shard = mapped(uri)
            insertion_idx = np.searchsorted(shard["gram"], ngrams)
            # If any entries share an n-gram's context, one is adjacent to its insertion point.
            for indices in np.clip(
                [insertion_idx - 1, insertion_idx], 0, len(shard["gram"]) - 1
            ):
                adjacent = shard["gram"][indices]
                same_ngram = adjacent == ngrams
                same_context = adjacent >> width == ngrams >> width
                probs[order - 1][span][same_ngram] = shard[prob_col][
                    indices[same_ngram]
                ]
                backoffs[order - 1][span][same_context] = shard[backoff_col][
                    indices[same_context]
                ]
        return probs, backoffs


def fit_language_identifier(
    docs: DataFrame, order: int = 4, false_rejection_rate: float = 0.001
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang`` of all rows with a language label and at least one letter.

    Duplicate rows each count, long texts are not truncated, and other columns are ignored. An
    empty table produces no models. Models are stored under ``spark.checkpoint.dir``.

    Rejection thresholds are calibrated by cross-validation over all texts. A language's threshold
    is the midpoint between the entropies of in-language texts and the closest foreign texts, raised
    if needed so that at most ``false_rejection_rate`` of in-language texts exceed it. A text that
    scores better under another language may be mislabelled, so it does not count as in-language.
    If no in-language texts remain, as for a language with a single example, the threshold is the
    entropy of the closest foreign texts.
    """
    text = whole_text()
    examples = docs.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"),
        F.pmod(F.xxhash64(text), _NUM_FOLDS).alias("fold"),
        text.alias("text"),
    )
    counts = examples.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, fold long, gram long, n long"
    )
    *fold_identifiers, identifier = _estimate_models(counts, order)
    return replace(
        identifier,
        limits=_calibrate_thresholds(
            identifier, fold_identifiers, examples, false_rejection_rate
        ),
    )


def _bits_per_character(order: int) -> int:
    return min(62 // order, 21)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character and the count per text (0 without letters)."""
    code_points, offsets = to_code_points(texts)
    width = _bits_per_character(order)
    char_counts = np.bincount(code_points)
    hashes = np.zeros(len(char_counts), np.int32)
    is_letter = np.zeros(len(char_counts), bool)
    for code_point in np.flatnonzero(char_counts).tolist():
        is_letter[code_point] = chr(code_point).isalpha()
        if category(chr(code_point))[0] in "LM":
            hashes[code_point] = 1 + ord(chr(code_point).lower()[0]) % (
                (1 << width) - 1
            )
    characters = hashes[code_points]
    mask = characters != 0
    mask[1:] |= characters[:-1] != 0
    mask &= np.repeat(
        np.logical_or.reduceat(is_letter[code_points], offsets[:-1]), np.diff(offsets)
    )
    lengths = np.add.reduceat(mask, offsets[:-1], dtype=np.int64)
    characters = characters[mask].astype(np.int64)
    ngrams = characters.copy()
    starts = sizes_to_offsets(lengths)[:-1]
    for lag in range(1, order):
        ngrams[lag:] |= characters[:-lag] << (width * lag)
    for prefix_len in range(1, order):
        ngrams[starts[lengths >= prefix_len] + prefix_len - 1] &= (
            1 << width * prefix_len
        ) - 1
    return ngrams, lengths


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch.select(["lang", "fold"]).to_pandas().groupby(["lang", "fold"])
        for (language, fold), rows in groups.indices.items():
            texts = batch["text"].take(rows)
            for chunk in slice_text_columns(texts, limit=_SLICE_BYTES):
                ngrams, counts = pc.value_counts(
                    _extract_ngrams(texts[chunk], order)[0]
                ).flatten()
                group_keys = [
                    pa.repeat(value, len(ngrams)) for value in (language, int(fold))
                ]
                yield pa.record_batch(
                    [*group_keys, ngrams, counts], ["lang", "fold", "gram", "n"]
                )


def _estimate_models(counts: DataFrame, order: int) -> list[LanguageIdentifier]:
    """Smooth highest-order counts into one identifier per held-out fold, then one for all data."""
    entries = _kneser_ney_counts(counts, order)
    models = defaultdict(list)
    shards = write_shards(
        _smooth_counts(entries), ["lang", "order"], "gram", _SHARD_ENTRIES
    )
    for language, *shard in shards:
        models[language].append(_Shard(*shard))
    totals = sorted(entries.groupBy("lang").agg(*_sums()).collect())
    models_by_fold = (
        {row.lang: models[row.lang] for row in totals if row[n]} for n in _COUNT_COLUMNS
    )
    return [
        LanguageIdentifier(order, fold_models, left_out=fold)
        for fold, fold_models in enumerate(models_by_fold)
    ]


def _sums() -> list[Column]:
    return [F.sum(n).alias(n) for n in _COUNT_COLUMNS]


def _per_fold_columns(prefix: str, expression: str) -> list[Column]:
    """Build one numbered column per held-out fold, substituting the fold number for ``{k}``."""
    return [
        F.expr(expression.format(k=k)).alias(f"{prefix}{k}") for k in _HELD_OUT_FOLDS
    ]


def _smooth_counts(entries: DataFrame) -> DataFrame:
    """Compute each entry's discounted ``probability`` and its context's ``backoff`` weight."""
    discount = (
        "(count_if(n{k} = 1) + 1) / (count_if(n{k} = 1) + 2 * count_if(n{k} = 2) + 2)"
    )
    discounts = entries.groupBy("lang", "order").agg(
        *_per_fold_columns("discount", discount)
    )
    return entries.join(F.broadcast(discounts), ["lang", "order"]).select(
        *("lang", "order", "gram"),
        *_per_fold_columns(
            "probability", "if(n{k} > 0, (n{k} - discount{k}) / total{k}, 0)"
        ),
        *_per_fold_columns(
            "backoff", "if(total{k} > 0, discount{k} * siblings{k} / total{k}, 1)"
        ),
    )


def _kneser_ney_counts(counts: DataFrame, order: int) -> DataFrame:
    """Compute the count ``n`` and context ``total`` for each language, order and n-gram.

    Below the highest order, ``n`` is the continuation count: the number of distinct characters that
    precede the n-gram. ``siblings`` is the number of n-grams with the same context.
    """
    width = _bits_per_character(order)

    def extract_suffix(length: str) -> Column:
        return F.expr(f"gram & (shiftleft(1L, {width} * least({length}, {order})) - 1)")

    n = [F.col(name) for name in _COUNT_COLUMNS]
    context = Window.partitionBy("lang", "order", F.shiftright("gram", width))
    return materialize(
        counts.groupBy("lang", "gram")
        .agg(*_per_fold_columns("n", "sum(if(fold = {k}, 0, n))"))
        .withColumn("order", F.explode(F.sequence(F.lit(1), F.lit(order))))
        .groupBy("lang", "order", extract_suffix("order + 1").alias("gram"))
        .agg(*_sums())
        .withColumn("highest", F.col("order") == order)
        .groupBy("lang", "order", extract_suffix("order").alias("gram"))
        .agg(*_per_fold_columns("n", "sum(if(highest, n{k}, least(n{k}, 1)))"))
        .select(
            "*",
            *(F.sum(n[k]).over(context).alias(f"total{k}") for k in _HELD_OUT_FOLDS),
            *(
                F.count_if(n[k] > 0).over(context).alias(f"siblings{k}")
                for k in _HELD_OUT_FOLDS
            ),
        )
    )


def _score_held_out(
    batches: Iterator[pa.RecordBatch], trials: list[LanguageIdentifier]
) -> Iterator[pa.RecordBatch]:
    """Yield the binned entropy of each text under every model trained without its fold."""
    for batch in batches:
        for fold, identifier in enumerate(trials):
            held_out = batch.filter(pc.equal(batch["fold"], fold))
            languages = pa.array(list(identifier.models), pa.string())
            for chunk in slice_text_columns(held_out["text"], limit=_SLICE_BYTES):
                bits, lengths = identifier._code_lengths(held_out["text"][chunk])
                labels = (
                    pc.index_in(held_out["lang"][chunk], languages)
                    .fill_null(-1)
                    .to_numpy()
                )
                in_language = labels[:, None] == np.arange(len(languages))
                misclassified = in_language & (
                    bits > bits.min(axis=1, initial=np.inf, keepdims=True)
                )
                text_idx, model_idx = np.nonzero(
                    (lengths[:, None] > 0) & ~misclassified
                )
                bins = np.ceil(
                    bits[text_idx, model_idx] / lengths[text_idx] * _STEPS_PER_BIT
                ).astype(np.int64)
                columns = [
                    languages.take(model_idx),
                    in_language[text_idx, model_idx],
                    bins,
                ]
                yield pa.record_batch(columns, ["lang", "own", "step"])
        release_memory()


def _calibrate_thresholds(
    identifier: LanguageIdentifier,
    trials: list[LanguageIdentifier],
    examples: DataFrame,
    false_rejection_rate: float,
) -> dict[str, float]:
    """Compute each language's threshold from in-language and foreign entropy histograms."""
    scores = examples.mapInArrow(
        partial(_score_held_out, trials=trials), "lang string, own boolean, step long"
    )
    histograms = defaultdict(list)
    for language, in_language, step, count in sorted(
        scores.groupBy(scores.columns).count().collect()
    ):
        histograms[language, in_language].append((step / _STEPS_PER_BIT, count))
    thresholds = {}
    for language in identifier.models:
        foreign_hist = histograms[language, False] or [
            (_bits_per_character(identifier.order), 1)
        ]
        thresholds[language] = foreign_entropy = _quantile(
            foreign_hist, _FOREIGN_ENTROPY_QUANTILE
        )
        if language_hist := histograms[language, True]:
            midpoint = (_quantile(language_hist, 0.5) + foreign_entropy) / 2
            thresholds[language] = max(
                midpoint, _quantile(language_hist, 1 - false_rejection_rate)
            )
    return thresholds


def _quantile(histogram: list[tuple[float, int]], q: float) -> float:
    values, counts = zip(*histogram)
    return values[np.searchsorted(np.cumsum(counts), q * sum(counts))]
