"""PII detection and redaction with a skip-chain conditional random field (CRF).

Patterns match PII with a verifiable format and fix the labels of its tokens. The CRF labels all
other tokens from their features and by message passing. A name identified once by a title or an
email address is therefore detected wherever the text repeats it. The same applies to a phone number
repeated without its country code, and to a card number mistyped or truncated to its last digits.

Tagging runs within each partition, without a shuffle, and the model has a fixed size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import batched, cycle
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidemark.llm.batches import changes, to_list_array, apply_text_udf, to_struct_array
from tidemark.llm.corpus import whole_text
from tidemark.llm.pii_examples import NAME, Span, generate_filler_text, insert_mentions
from tidemark.llm.pii_patterns import PATTERN_KINDS, Spans, match_patterns
from tidemark.llm.random_field import (
    BURN_IN_SWEEPS,
    Graph,
    RandomField,
    train_random_field,
)
from tidemark.llm.skip_chain import OUTSIDE, GapType, Tokens

_SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint, confidence double, matched boolean>>"
_ANNOTATIONS_SCHEMA = "array<struct<kind string, start bigint, end bigint>>"
# Small slices keep the token arrays in the CPU cache.
_SLICE_BYTES = 1 << 18
_MIN_EXAMPLES, _EXAMPLES_PER_STEP = 400, 8
_HIGH_CONFIDENCE_THRESHOLD = 0.8


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF tagger whose labels are ``OUTSIDE`` followed by ``kinds``."""

    kinds: tuple[str, ...]
    field: RandomField

    def spans(self, text: Column | str) -> Column:
        """Return the PII spans in a text, ordered by ``kinds`` and then by position.

        Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a
        ``confidence``. Pattern matches are always included, with ``matched`` set and confidence 1.
        Inferred spans overlap neither the matches nor each other. Ties resolve to the earlier
        label, ``OUTSIDE`` first. A null or empty text has no spans, and a long text is processed
        as a single graph.
        """
        return apply_text_udf(self._spans, _SPANS_SCHEMA, text, limit=_SLICE_BYTES)

    def redacted(self, text: Column | str) -> Column:
        """Replace each PII span with a tag such as ``[EMAIL]``; overlapping spans share one tag.

        A text without spans, including a null, is returned unchanged.
        """
        return F.coalesce(
            apply_text_udf(self._redacted, "string", text, limit=_SLICE_BYTES), text
        )

    def _spans(self, texts: pa.Array) -> pa.Array:
        matches = match_patterns(texts)
        inferred, confidence = self._infer(texts, matches)
        text_indices, kinds, starts, ends = map(np.concatenate, zip(matches, inferred))
        order = np.lexsort([starts, kinds, text_indices])
        spans = to_struct_array(
            kind=pa.array(self.kinds).take(kinds),
            start=starts,
            end=ends,
            confidence=np.append(np.ones(len(matches.owners)), confidence),
            matched=np.arange(len(text_indices)) < len(matches.owners),
        )
        return to_list_array(spans.take(order), text_indices[order], len(texts))

    def _infer(self, texts: pa.Array, matches: Spans) -> tuple[Spans, np.ndarray]:
        """Return the spans that the CRF adds, each with the minimum probability of its tokens.

        If ``OUTSIDE`` scores highest for every token of a text, that is its best labelling
        regardless of the edges, so message passing only runs on the other texts.
        """
        tokens = Tokens(texts)
        unary_labels = self.field.evidence(tokens.features).argmax(axis=0)
        candidate_indices = np.union1d(
            tokens.owners[unary_labels != OUTSIDE], matches.owners
        )
        if not len(candidate_indices):
            return Spans.of([]), np.zeros(0)
        tokens = Tokens(texts.take(candidate_indices))
        matches = matches._replace(
            owners=np.searchsorted(candidate_indices, matches.owners)
        )
        labels, probabilities = self._label(tokens, tokens.labels(matches))
        run_starts = np.flatnonzero(changes(labels) | (tokens.gaps == GapType.BREAK))
        is_pii = labels[run_starts] != OUTSIDE
        first_tokens = run_starts[is_pii]
        last_tokens = np.append(run_starts[1:], len(labels))[is_pii] - 1
        text_indices = tokens.owners[first_tokens]
        starts, ends = (
            np.stack([tokens.starts[first_tokens], tokens.ends[last_tokens]])
            - tokens.bounds[text_indices]
        )
        spans = Spans(
            candidate_indices[text_indices], labels[first_tokens] - 1, starts, ends
        )
        return spans, np.minimum.reduceat(probabilities, run_starts)[is_pii]

    def _label(
        self, tokens: Tokens, pattern_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely label and its probability for each token outside the matches.

        High-confidence labels from the linear chain are fixed first. Otherwise many repeats of a
        name without a cue, each leaning towards ``OUTSIDE``, would outweigh the mention with one.
        """
        chain_marginals = replace(self.field, sweeps=BURN_IN_SWEEPS).marginals(
            tokens.chain(pattern_labels)
        )
        fixed_labels = np.where(
            chain_marginals.max(axis=0) >= _HIGH_CONFIDENCE_THRESHOLD,
            chain_marginals.argmax(axis=0),
            OUTSIDE,
        )
        marginals = np.where(
            fixed_labels == OUTSIDE,
            self.field.marginals(tokens.skip_chain(fixed_labels)),
            chain_marginals,
        )
        return np.where(
            pattern_labels == OUTSIDE, marginals.argmax(axis=0), OUTSIDE
        ), marginals.max(axis=0)

    def _redacted(self, texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, self._spans(texts).to_pylist())
        redacted = [
            _replace_spans_with_tags(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(redacted, pa.string())


def fit_pii_tagger(
    docs: DataFrame,
    annotations: str | None = None,
    max_rows: int = 400,
    max_bytes: int = 1 << 19,
    epochs: int = 4,
    sweeps: int = 6,
) -> PiiTagger:
    """Train a tagger on up to ``max_rows`` distinct whole texts, totalling at most ``max_bytes``.

    Labels come from pattern matches and from synthetic mentions, which are regenerated for each of
    the ``epochs`` (see ``pii_examples``). ``annotations`` optionally names a column of additional
    labels, an array of ``kind``, ``start`` and ``end``, which may introduce new kinds. Rows where
    it is not null are sampled first. Annotations with a null field or out-of-range offsets are
    ignored.

    The model depends only on texts and annotations, not on ids, other columns, duplicate rows or
    row order. A small sample is padded with synthetic text, so an empty input still produces a
    model.
    """
    rng, sample = Random(0), _sample_training_texts(
        docs, annotations, max_rows, max_bytes
    )
    sample += [
        (generate_filler_text(rng), []) for _ in range(_MIN_EXAMPLES - len(sample))
    ]
    examples = [insert_mentions(text, spans, rng) for text, spans in sample * epochs]
    rng.shuffle(examples)
    annotated_kinds = sorted({span.kind for _, spans in sample for span in spans})
    kinds = tuple(dict.fromkeys([*PATTERN_KINDS, NAME, *annotated_kinds]))
    batches = zip(batched(examples, _EXAMPLES_PER_STEP), cycle([False, True]))
    steps = [
        _build_labelled_graph(batch, kinds, with_skip_edges)
        for batch, with_skip_edges in batches
    ]
    return PiiTagger(kinds, train_random_field(steps, 1 + len(kinds), sweeps))


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for every row, including duplicates and null ids.

    Other columns are ignored, and an empty input gives an empty result.
    """
    return docs.select("doc_id", tagger.spans("text").alias("spans"))


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace the PII in ``text`` with tags, keeping all rows and columns."""
    return docs.withColumn("text", tagger.redacted("text"))


def _sample_training_texts(
    docs: DataFrame, annotations: str | None, max_rows: int, max_bytes: int
) -> list[tuple[str, list[Span]]]:
    """Sample rows using only their hashes and sizes, then collect just the selected texts."""
    spans_col = F.lit(None).cast(_ANNOTATIONS_SCHEMA)
    if annotations:
        spans_col = F.transform(
            annotations, lambda span: F.struct(span.kind, span.start, span.end)
        )
    texts = docs.select(
        whole_text().alias("text"), spans_col.cast(_ANNOTATIONS_SCHEMA).alias("notes")
    )
    texts = texts.withColumn("lot", F.xxhash64("text", "notes"))
    sizes = texts.selectExpr(
        "notes IS NULL AS bare", "lot", "octet_length(text) AS size"
    ).distinct()
    candidates = (
        sizes.filter(F.col("size") <= max_bytes).orderBy("bare", "lot").limit(max_rows)
    )
    remaining_bytes, selected_hashes = max_bytes, []
    for _, row_hash, size in candidates.collect():
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected_hashes.append(row_hash)
    sampled_rows = texts.filter(F.col("lot").isin(selected_hashes)).distinct().collect()
    sampled_rows.sort(key=lambda row: row.lot)
    return [
        (text, _annotated_spans(text, raw_spans or []))
        for text, raw_spans, _ in sampled_rows
    ]


def _annotated_spans(text: str, annotations: list[Row | None]) -> list[Span]:
    """Convert valid annotations to spans, setting ``echo`` on substrings of earlier mentions."""
    spans, seen_mentions = [], ""
    non_null = (
        annotation
        for annotation in annotations
        if annotation and None not in tuple(annotation)
    )
    for kind, start, end in sorted(non_null, key=lambda annotation: annotation.start):
        if 0 <= start < end <= len(text):
            spans.append(Span(kind, start, end, echo=text[start:end] in seen_mentions))
            seen_mentions += f"\n{text[start:end]}"
    return spans


def _build_labelled_graph(
    examples: Sequence[tuple[str, list[Span]]],
    kinds: tuple[str, ...],
    with_skip_edges: bool,
) -> tuple[Graph, np.ndarray]:
    """Build a graph and its ground-truth labels for one of the two tagging stages.

    The linear chain learns mentions identifiable on their own; the skip chain learns their repeats.
    """
    texts = pa.array([text for text, _ in examples])
    tokens = Tokens(texts)
    pattern_labels = tokens.labels(match_patterns(texts))

    def build_labels(include_repeats: bool) -> np.ndarray:
        labelled_spans = [
            (text_index, kinds.index(span.kind), span.start, span.end)
            for text_index, (_, spans) in enumerate(examples)
            for span in spans
            if include_repeats or not span.echo
        ]
        return np.where(
            pattern_labels == OUTSIDE,
            tokens.labels(Spans.of(labelled_spans)),
            pattern_labels,
        )

    graph = (
        tokens.skip_chain(build_labels(include_repeats=False))
        if with_skip_edges
        else tokens.chain(pattern_labels)
    )
    return graph, build_labels(include_repeats=with_skip_edges)


def _replace_spans_with_tags(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
