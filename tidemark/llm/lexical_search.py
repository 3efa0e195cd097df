"""Ranked lexical search that indexes the query items and scans the corpus against them.

An inverted index is built and broadcast for each block of items. The first pass over the corpus
computes the document frequency of each indexed term. In the second, each task scores its documents
against the postings and keeps a top-k heap per item. Only counts and heaps are shuffled, so neither
very common terms nor large groups of duplicates cause task skew.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    release_memory,
    slice_by_size,
    expand_segments,
    slice_text_columns,
)
from tidemark.llm.corpus import lower_ascii, whole_text
from tidemark.llm.words import PLAIN_WORD_PATTERN, build_translation_table
from tidemark.sources.scratch import materialize, new_scratch_path

_TERM_BYTES = build_translation_table(PLAIN_WORD_PATTERN)
# Number of hash buckets for items. Measured bucket sizes determine the block boundaries.
_ITEM_BUCKETS = 1 << 16
# Size of one posting in the index, excluding its term.
_POSTING_BYTES = 16
# Limit on the number of scores and postings that a task processes at once.
_MAX_SCORE_CELLS = 1 << 20
# Sentinel term id for corpus totals over all terms, indexed or not.
_ANY_TERM = -1


@dataclass(frozen=True)
class BM25Config:
    """BM25 settings. Scores are integers, so scores and ties never depend on summation order.

    A term's IDF weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``, where ``N`` is the number of
    documents with at least one term and ``df`` is the document frequency. The weight is multiplied
    by the saturated term frequency in millionths. ``k1_tenths`` and ``b_percent`` set k1 and b.
    """

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "Expected top >= 1, k1_tenths >= 0 and b_percent from 0 to 100."
            )


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    ranking: BM25Config = BM25Config(),
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each item's top documents as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``items`` must have ``item_id`` and ``text``. Terms are runs of ASCII letters, digits and
    non-ASCII characters, ignoring ASCII case. Long texts are not truncated, and an item's terms are
    deduplicated. Ranks start at 1 and scores are positive. Ties are broken by ascending ``doc_id``,
    nulls last.

    Null or empty texts have no terms, so such items and documents never match. Every row of
    ``docs`` counts as a document, including duplicates. Rows of ``items`` with the same id,
    including null, are merged into one item with all their terms. Other columns are ignored, and
    the result is empty if either table is empty.

    Each index holds at most ``block_bytes`` plus one hash bucket (1/65,536 of the items). Remaining
    items go into additional blocks, each costing two passes over the corpus. The block size does
    not affect the result.
    """
    spark = docs.sparkSession
    corpus = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    hit_schema = (
        items.select("item_id")
        .schema.toNullable()
        .add("doc_id", "long")
        .add("score", "long")
    )
    rank_window = Window.partitionBy("item_id").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    paths = []
    for block in _blocks(items, block_bytes):
        index = spark.sparkContext.broadcast(_Index.over(block))
        scorer = _build_scorer(corpus, index, ranking)
        partition_hits = corpus.mapInArrow(
            partial(_find_top_k_hits, index=index, scorer=scorer), hit_schema
        )
        ranked_hits = partition_hits.withColumn(
            "rank", F.row_number().over(rank_window)
        )
        paths.append(new_scratch_path(spark, "hits"))
        materialize(ranked_hits.filter(F.col("rank") <= ranking.top), paths[-1])
        index.destroy()
    hits = spark.read.schema(f"{hit_schema.toDDL()}, rank int").parquet(*paths)
    return hits.select("item_id", "rank", "doc_id", "score")


class _TermCounts(NamedTuple):
    """Sparse term counts. ``lengths`` is per text; other fields are per (text, indexed term)."""

    lengths: np.ndarray
    owners: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray

    def of_texts(self, text_slice: slice) -> "_TermCounts":
        """Return the counts for a slice of the texts."""
        span = slice(*np.searchsorted(self.owners, [text_slice.start, text_slice.stop]))
        text_idx = self.owners[span] - text_slice.start
        return _TermCounts(
            self.lengths[text_slice], text_idx, self.terms[span], self.frequencies[span]
        )


class _Index(NamedTuple):
    """Inverted index. Items containing term ``t`` are ``postings[bounds[t] : bounds[t + 1]]``."""

    item_ids: pa.Array
    terms: pa.Array
    bounds: np.ndarray
    postings: np.ndarray

    @classmethod
    def over(cls, items: pa.Table) -> "_Index":
        """Build an index from rows of ``item_id`` and distinct ``terms``."""
        term_lists = items["terms"].combine_chunks()
        encoded = term_lists.flatten().dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        postings = pc.list_parent_indices(term_lists).to_numpy()[
            np.argsort(term_ids, kind="stable")
        ]
        offsets = sizes_to_offsets(np.bincount(term_ids))
        return cls(
            items["item_id"].combine_chunks(), encoded.dictionary, offsets, postings
        )

    def count_terms(self, texts: pa.Array) -> _TermCounts:
        """Count indexed terms per text. Terms are matched on their bytes, so they never collide."""
        data, offsets = to_bytes_and_offsets(texts)
        normalized = np.frombuffer(data.tobytes().translate(_TERM_BYTES), np.uint8)
        tokens = pc.ascii_split_whitespace(
            to_binary_array(normalized, offsets).view(pa.string())
        )
        text_idx = pc.list_parent_indices(tokens).to_numpy()
        words = tokens.flatten()
        lengths = np.bincount(
            text_idx[pc.binary_length(words).to_numpy() > 0], minlength=len(texts)
        )
        term_ids = pc.index_in(words, self.terms).fill_null(-1).to_numpy()
        pairs = (text_idx * len(self.terms) + term_ids)[term_ids >= 0]
        pairs, counts = np.unique(pairs, return_counts=True)
        return _TermCounts(lengths, *np.divmod(pairs, len(self.terms)), counts)


class _BM25Scorer(NamedTuple):
    """BM25 settings, corpus statistics and the IDF weight of each indexed term."""

    ranking: BM25Config
    documents: int
    occurrences: int
    weights: np.ndarray

    def scores(self, index: _Index, counts: _TermCounts) -> np.ndarray:
        """Return a score matrix with one row per text and one column per item."""
        b = self.ranking.b_percent
        total_terms = max(self.occurrences, 1)
        # Use Python integers, since this product can overflow 64 bits in a very large corpus.
        scaled_lengths = np.array(
            [b * n * self.documents // total_terms for n in counts.lengths.tolist()]
        )
        norms = 100 - b + scaled_lengths[counts.owners]
        denominators = 1000 * counts.frequencies + self.ranking.k1_tenths * norms
        impacts = self.weights[counts.terms] * (
            10**9 * counts.frequencies // denominators
        )
        starts = index.bounds[counts.terms]
        pair_idx, offsets = expand_segments(index.bounds[counts.terms + 1] - starts)
        flat_idx = (counts.owners * len(index.item_ids))[pair_idx] + index.postings[
            starts[pair_idx] + offsets
        ]
        scores = np.zeros((len(counts.lengths), len(index.item_ids)), np.int64)
        np.add.at(scores.reshape(-1), flat_idx, impacts[pair_idx])
        return scores


class _TopKHeaps:
    """One bounded min-heap per item, holding its highest-scoring documents so far."""

    def __init__(self, items: int, size: int):
        self._size = size
        self._heaps = [[] for _ in range(items)]
        self._least_scores = np.ones(items, np.int64)

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        """Add a batch of scored documents, pushing only each item's top k onto its heap."""
        by_id = pc.sort_indices(doc_ids).to_numpy()
        items = np.flatnonzero(scores.max(axis=0) >= self._least_scores)
        top_rows = by_id[
            np.argsort(-scores[:, items][by_id], axis=0, kind="stable")[: self._size]
        ]
        ranks, columns = np.nonzero(
            scores[top_rows, items] >= self._least_scores[items]
        )
        rows = top_rows[ranks, columns]
        items = items[columns]
        candidates = zip(
            items.tolist(), scores[rows, items].tolist(), doc_ids.take(rows).to_pylist()
        )
        for item, score, doc_id in candidates:
            heap = self._heaps[item]
            push = heapq.heappush if len(heap) < self._size else heapq.heappushpop
            push(heap, (score, doc_id is not None, -(doc_id or 0)))
            if len(heap) == self._size:
                self._least_scores[item] = heap[0][0]

    def hits(self, item_ids: pa.Array) -> pa.RecordBatch:
        """Return the entries of all heaps as one record batch."""
        items, _ = expand_segments(np.array([len(heap) for heap in self._heaps]))
        entries = [entry for heap in self._heaps for entry in heap]
        doc_ids = pa.array(
            [-key if has_id else None for _, has_id, key in entries], pa.int64()
        )
        scores = pa.array([score for score, _, _ in entries], pa.int64())
        return pa.record_batch(
            dict(item_id=item_ids.take(items), doc_id=doc_ids, score=scores)
        )


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield blocks of ``item_id`` and ``terms``, skipping items that have no terms."""
    terms = F.regexp_extract_all(
        lower_ascii(whole_text()), F.lit(PLAIN_WORD_PATTERN), 0
    )
    postings = items.select("item_id", F.explode(terms).alias("term")).distinct()
    bucket = F.pmod(F.xxhash64("item_id"), _ITEM_BUCKETS)
    size = F.sum(F.octet_length("term") + _POSTING_BYTES)
    sizes = (
        postings.groupBy(bucket.alias("bucket")).agg(size).toArrow().sort_by("bucket")
    )
    buckets, sizes = (column.to_numpy() for column in sizes.columns)
    for bucket_slice in slice_by_size(sizes, block_bytes):
        block = postings.filter(
            bucket.between(*buckets[bucket_slice][[0, -1]].tolist())
        )
        yield block.groupBy("item_id").agg(
            F.collect_list("term").alias("terms")
        ).toArrow()


def _iter_term_counts(
    batches: Iterator[pa.RecordBatch], index: _Index
) -> Iterator[tuple[pa.RecordBatch, _TermCounts]]:
    for batch in batches:
        for rows in slice_text_columns(batch["text"]):
            yield batch[rows], index.count_terms(batch["text"][rows])
        release_memory()


def _build_scorer(
    corpus: DataFrame, index: Broadcast, ranking: BM25Config
) -> _BM25Scorer:
    """Build a scorer by aggregating per-partition document frequencies and corpus totals."""
    partition_counts = corpus.select("text").mapInArrow(
        partial(_count_document_frequencies, index=index),
        "term long, documents long, occurrences long",
    )
    totals = partition_counts.groupBy("term").sum("documents", "occurrences").toArrow()
    terms, doc_counts, occurrences = (column.to_numpy() for column in totals.columns)
    doc_freqs = np.zeros(len(index.value.terms) + 1, np.int64)
    doc_freqs[terms] = doc_counts
    corpus_size = int(doc_freqs[_ANY_TERM])
    weights = np.floor(1000 * np.log((2 * corpus_size + 2) / (2 * doc_freqs + 1)))
    return _BM25Scorer(
        ranking, corpus_size, int(occurrences.sum()), weights.astype(np.int64)
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], index: Broadcast
) -> Iterator[pa.RecordBatch]:
    terms = np.append(np.arange(len(index.value.terms)), _ANY_TERM)
    doc_counts, occurrences = np.zeros((2, len(terms)), np.int64)
    for _, counts in _iter_term_counts(batches, index.value):
        np.add.at(doc_counts, counts.terms, 1)
        doc_counts[_ANY_TERM] += np.count_nonzero(counts.lengths)
        occurrences[_ANY_TERM] += counts.lengths.sum()
    totals = pa.record_batch(
        {"term": terms, "documents": doc_counts, "occurrences": occurrences}
    )
    yield totals.filter(doc_counts > 0)


def _find_top_k_hits(
    batches: Iterator[pa.RecordBatch], index: Broadcast, scorer: _BM25Scorer
) -> Iterator[pa.RecordBatch]:
    index = index.value
    heaps = _TopKHeaps(len(index.item_ids), scorer.ranking.top)
    n_postings = np.diff(index.bounds)
    for rows, counts in _iter_term_counts(batches, index):
        cost = np.bincount(counts.owners, n_postings[counts.terms], len(rows)) + len(
            index.item_ids
        )
        for chunk in slice_by_size(cost, _MAX_SCORE_CELLS):
            heaps.offer(
                rows["doc_id"][chunk], scorer.scores(index, counts.of_texts(chunk))
            )
    yield heaps.hits(index.item_ids)
