"""Benchmark contamination detection using a prefix-filtered set join (Xiao et al., 2008).

Each window of a benchmark item is a set of word shingles. If a match may miss up to ``slack`` of
them, it must contain at least one of any ``slack + 1``. Only the ``slack + 1`` that are rarest in
the corpus are therefore joined with the document shingles. Length and position filters prune most
candidates, and the rest are verified against the actual words of a window-sized span.

The corpus is scanned twice, to count and to probe, and its texts are not shuffled. Only a
fixed-size Bloom filter is sent to the tasks, so the benchmark can be arbitrarily large.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import to_list_array, apply_text_udf, to_struct_array
from tidemark.llm.corpus import document_key, with_row_struct, lower_ascii, whole_text
from tidemark.llm.sieve import BloomFilter, probe_bloom_filter
from tidemark.llm.words import PLAIN_WORD_PATTERN, Words, build_translation_table
from tidemark.operators.skew import join_lookup
from tidemark.sources.scratch import materialize

_WORD_BYTES = build_translation_table(PLAIN_WORD_PATTERN)
_PROBE_SCHEMA = (
    "struct<n_words bigint, sightings array<struct<"
    "shingle bigint, position bigint, context_start bigint, context string>>>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark item in a document.

    Words are runs of ASCII letters, digits and non-ASCII characters, ignoring ASCII case. A window
    is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches
    a document span of equal length that contains at least a ``containment`` fraction of its
    shingles, each shifted by no more words than the number of shingles allowed to be missing. A
    containment of 1 requires an exact word match.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "Shingles must fit in a window, and containment lie within (0, 1]."
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` per row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text``. ``spans`` holds the sorted ``(start, end)``
    word offsets of all matches, zero-based and end-exclusive. ``n_hit`` counts the words covered by
    any span, and ``item_ids`` lists the distinct matched items in sorted order.

    In both tables, null or empty texts have no words and long texts are not truncated. Documents
    with a null id are processed normally. Items with a null id match but are left out of
    ``item_ids``. Duplicate rows get identical results, and other columns are ignored. An empty
    benchmark matches nothing, and an empty corpus returns no rows.
    """
    windows = materialize(_build_windows(benchmark, overlap))
    probed, occurrences = _find_occurrences(docs, windows, overlap)
    # Deduplicate first, so item ids are joined once per document and phrase, not per occurrence.
    phrases = occurrences.select("key", "phrase").distinct()
    item_matches = join_lookup(
        phrases, windows.select("phrase", "item_id").distinct(), "phrase"
    )
    span_matches = occurrences.select("key", F.struct("start", "end").alias("span"))
    matches = span_matches.unionByName(
        item_matches.drop("phrase"), allowMissingColumns=True
    )
    spans = F.sort_array(F.collect_set("span"))
    covered = F.flatten(
        F.transform(spans, lambda span: F.sequence(span.start, span.end - 1))
    )
    hits = matches.groupBy("key").agg(
        F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        spans.alias("spans"),
    )
    return join_lookup(probed.select("key", "n_words"), hits, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("item_ids", "spans")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that match any benchmark window, preserving all columns and duplicate rows.

    Only rows that pass a Bloom filter of the contaminated documents take part in the anti join;
    the rest bypass it.
    """
    _, occurrences = _find_occurrences(
        docs, materialize(_build_windows(benchmark, overlap)), overlap
    )
    contaminated = materialize(occurrences.select("key").distinct())
    fingerprint = F.col("key.fingerprint")
    candidates, clean = BloomFilter(contaminated, fingerprint).split(
        with_row_struct(docs, key=document_key()), fingerprint
    )
    return clean.unionByName(candidates.join(contaminated, "key", "left_anti")).select(
        "row.*"
    )


def _find_occurrences(
    docs: DataFrame, windows: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all documents (``key, n_words``) and their matches (``key, phrase, start, end``)."""
    widths = sorted(row.width for row in windows.select("width").distinct().collect())
    prefixes = materialize(_select_prefix_shingles(docs, windows, widths))
    bloom_filter = BloomFilter(prefixes, F.col("shingle")).to_numpy()
    probe = apply_text_udf(
        partial(
            _extract_candidate_contexts,
            sieve=bloom_filter,
            widths=widths,
            overlap=overlap,
        ),
        _PROBE_SCHEMA,
        "text",
    )
    probed = docs.select(document_key().alias("key"), probe.alias("probe"))
    probed = materialize(probed.select("key", "probe.*"))

    candidates = probed.select("key", "n_words", F.inline("sightings"))
    min_start = F.expr(
        "greatest(position - offset - slack, position + width - size, 0)"
    )
    max_start = F.expr("least(position - offset + slack, position, n_words - size)")
    span_words = F.expr("slice(split(context, ' '), start - context_start + 1, size)")
    verified = (
        join_lookup(candidates, prefixes, "shingle")
        .filter((F.col("size") <= F.col("n_words")) & (min_start <= max_start))
        .withColumn("start", F.explode(F.sequence(min_start, max_start)))
        .filter(
            _count_missing_shingles(F.split("phrase", " "), span_words)
            <= F.col("slack")
        )
        .select("key", "phrase", "start", F.expr("start + size").alias("end"))
    )
    return probed, materialize(verified)


def _build_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return one row per item window, with its ``phrase``, word count (``size``) and shingles."""
    hash_shingles = partial(_hash_item_shingles, width=overlap.shingle_words)
    items = benchmark.select(
        "item_id",
        F.regexp_extract_all(
            lower_ascii(whole_text()), F.lit(PLAIN_WORD_PATTERN), 0
        ).alias("words"),
        apply_text_udf(hash_shingles, "array<bigint>", "text").alias("shingles"),
    )
    size = F.least(F.size("words"), F.lit(overlap.window_words))
    width = F.least(size, F.lit(overlap.shingle_words))
    n_shingles = size - width + 1
    slack = n_shingles - F.ceil(
        n_shingles * F.lit(overlap.containment).cast("decimal(10, 9)")
    )

    def build_window(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice("words", start, size), " ").alias("phrase"),
            size.alias("size"),
            width.alias("width"),
            slack.cast("int").alias("slack"),
            F.slice("shingles", start, n_shingles).alias("shingles"),
        )

    windows = F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), build_window
    )
    return items.select("item_id", F.inline(windows)).filter("size > 0")


def _select_prefix_shingles(
    docs: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Pick each distinct window's ``slack + 1`` rarest shingles, then keep those in the corpus."""
    tokens = windows.dropDuplicates(["phrase"]).select(
        "phrase",
        "size",
        "width",
        "slack",
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    bloom_filter = BloomFilter(tokens, F.col("shingle")).to_numpy()
    candidate_hashes = apply_text_udf(
        partial(_find_candidate_hashes, sieve=bloom_filter, widths=widths),
        "array<bigint>",
        "text",
    )
    counts = (
        docs.select(F.explode(candidate_hashes).alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    rarest_first = Window.partitionBy("phrase").orderBy("count", "shingle", "offset")
    return (
        join_lookup(tokens, materialize(counts), "shingle", "left")
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter("rank <= slack + 1 AND count IS NOT NULL")
        .drop("rank", "count")
    )


def _count_missing_shingles(window_words: Column, span_words: Column) -> Column:
    """Count window shingles with no match in the span within ``slack`` words of their position."""
    width, slack = F.col("width"), F.col("slack")
    last_pos = F.col("size") - width + 1

    def is_missing(pos: Column) -> Column:
        starts = F.sequence(
            F.greatest(pos - slack, F.lit(1)), F.least(pos + slack, last_pos)
        )
        shingle = F.slice(window_words, pos, width)
        return ~F.exists(
            starts, lambda start: F.slice(span_words, start, width) == shingle
        )

    return F.size(F.filter(F.sequence(F.lit(1), last_pos), is_missing))


def _hash_item_shingles(texts: pa.Array, width: int) -> pa.Array:
    words = Words(texts, _WORD_BYTES)
    starts = words.starts_shingle(width)
    return to_list_array(
        words.shingles(width)[starts].view(np.int64), words.owners[starts], len(texts)
    )


def _filter_shingles(words: Words, sieve: np.ndarray, widths: list[int]) -> np.ndarray:
    """Return start, width and hash rows for shingles that pass the Bloom filter, in text order."""

    def iter_candidates_by_width() -> Iterator[np.ndarray]:
        yield np.zeros((3, 0), np.int64)
        for width in widths:
            hashes = words.shingles(width).view(np.int64)
            starts = probe_bloom_filter(sieve, hashes)
            starts = starts[words.left[starts] >= width]
            yield np.stack([starts, np.full(len(starts), width), hashes[starts]])

    candidates = np.hstack(list(iter_candidates_by_width()))
    return candidates[:, np.argsort(candidates[0], kind="stable")]


def _find_candidate_hashes(
    texts: pa.Array, sieve: np.ndarray, widths: list[int]
) -> pa.Array:
    words = Words(texts, _WORD_BYTES)
    starts, _, hashes = _filter_shingles(words, sieve, widths)
    return to_list_array(hashes, words.owners[starts], len(texts))


def _extract_candidate_contexts(
    texts: pa.Array, sieve: np.ndarray, widths: list[int], overlap: OverlapConfig
) -> pa.Array:
    """Return each text's candidate prefix shingles, with enough context to verify a window."""
    words = Words(texts, _WORD_BYTES)
    starts, width, hashes = _filter_shingles(words, sieve, widths)
    margin = np.where(width < overlap.shingle_words, 0, overlap.window_words - width)
    position = words.positions[starts]
    lookback = np.minimum(margin, position)
    lookahead = np.minimum(width + margin, words.left[starts])
    candidates = to_struct_array(
        shingle=hashes,
        position=position,
        context_start=position - lookback,
        context=words.phrases(starts - lookback, starts + lookahead - 1),
    )
    candidates_by_text = to_list_array(candidates, words.owners[starts], len(texts))
    return to_struct_array(n_words=words.counts, sightings=candidates_by_text)
