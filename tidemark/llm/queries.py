"""Predefined queries that run the corpus operators on the tables in a folder.

Each takes ``(spark, folder)``, processes every document, and summarises texts, spans and files as
counts and digests. Models train on most documents and flag the rest as ``held_out``, so accuracy
can be evaluated from the result. Constants ending in ``_SQL`` are equivalent DuckDB queries.
"""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, whole_text
from tidemark.llm.decontamination import find_contamination
from tidemark.llm.language_id import fit_language_identifier
from tidemark.llm.lexical_search import search_documents
from tidemark.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps
from tidemark.llm.near_duplicates import find_near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.pii import find_pii, fit_pii_tagger
from tidemark.llm.pii_patterns import PATTERN_KINDS
from tidemark.llm.quality_classifier import fit_subword_classifier
from tidemark.llm.quality_rules import score_quality
from tidemark.llm.token_files import TokenFiles, write_token_files
from tidemark.llm.tokens import Encoder
from tidemark.llm.toxicity import fit_toxicity_scorer
from tidemark.llm.whitening import whiten_embeddings
from tidemark.sources.scratch import new_scratch_path
from tidemark.sources.store import Store

TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 0
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
DECISION_SCORE = 0.3


def default_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the byte-level tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Encoder.from_file(os.path.join(folder, TOKENIZER_FILE), END_ID)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, keyed by its smallest id."""
    return find_near_duplicates(DOCUMENTS.read(spark, folder)).drop("digest")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's most likely language and flag implausible predictions."""
    docs = DOCUMENTS.read(spark, folder)
    held_out = _in_fold(2, of=4)
    prediction = fit_language_identifier(docs.filter(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.* EXCEPT (lang)"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that pass the length and repetition filters and the rule-based label model."""
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)
    return score_quality(DOCUMENTS.read(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        failed.alias("base_failed"),
        (~failed & F.col("good")).alias("kept"),
        "p_good",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is labelled as good."""

    def fit_scorer(docs: DataFrame, labels: DataFrame) -> Column:
        return fit_subword_classifier(docs, labels, "quality").probabilities("text")[1]

    return _train_and_score(spark, folder, _in_fold(0, of=5), fit_scorer)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids, then read them back through the index and checksum them per document.

    The index is keyed by document id, so a duplicate id gives one row and a null id gives none,
    although their tokens are still written and count towards ``start``.
    """
    docs = DOCUMENTS.read(spark, folder)
    path = new_scratch_path(spark, "token-files")
    written = write_token_files(docs, path, default_encoder())
    stored = TokenFiles.open(written.path).look_up(docs)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 tokens."""
    return pack_documents(DOCUMENTS.read(spark, folder), default_encoder())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        DOCUMENTS.read(spark, folder), BENCHMARK.read(spark, folder)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT is_item, id, least(len(words), 10) AS own_size, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), hits AS (
    SELECT d.id, i.id AS item_id, unnest(range(d.place, d.place + i.own_size)) AS place
    FROM (FROM runs WHERE NOT is_item) d
    JOIN (FROM runs WHERE is_item AND len(run) = own_size) i
      ON d.word = i.word AND d.run[:i.own_size] = i.run
)
SELECT t.id AS doc_id, any_value(t.n_words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
           AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) t LEFT JOIN hits USING (id)
GROUP BY t.id
"""


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and summarise the remaining text."""
    docs = DOCUMENTS.read(spark, folder).select("doc_id", "text")
    text_digest = F.sha2(whole_text("row.text"), 256)
    return apply_bitmaps(docs, compute_keep_bitmaps(docs)).select(
        "row.doc_id", "n_lines", "n_dropped", text_digest.alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
                       FILTER (keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is labelled as toxic."""

    def fit_scorer(docs: DataFrame, labels: DataFrame) -> Column:
        return fit_toxicity_scorer(docs, labels, "toxic").probability("text")

    return _train_and_score(spark, folder, _in_fold(2, of=4), fit_scorer)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find the PII spans in each document. The counts and digest cover only pattern matches."""
    docs = DOCUMENTS.read(spark, folder)
    pattern_spans = F.filter("spans", lambda span: span.matched)

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return find_pii(docs, fit_pii_tagger(docs)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def best_matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return search_documents(
        DOCUMENTS.read(spark, folder), BENCHMARK.read(spark, folder)
    )


BEST_MATCHING_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT is_item, id, term, count(*) AS tf FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
              UNION ALL SELECT true, item_id, text FROM benchmark))
    GROUP BY ALL
), counts AS (
    SELECT id, term, tf, sum(tf) OVER (PARTITION BY id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item
), scores AS (
    SELECT i.id AS item_id, d.id AS doc_id, sum(
        floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * d.tf // (1000 * d.tf + 8 * (10 + 90 * n * docs // total))))::BIGINT AS score
    FROM counts d JOIN (FROM terms WHERE is_item) i USING (term),
         (SELECT count(DISTINCT id) AS docs, sum(tf) AS total FROM counts)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's whitened value on each of the top four principal components."""
    result = whiten_embeddings(EMBEDDINGS.read(spark, folder))
    explained = F.lit(result.model.explained.tolist()).cast("array<double>")
    return result.rows.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(result.model.count).cast("bigint").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        explained[F.col("pos")].alias("explained"),
        F.lit(result.identity_error).alias("identity_error"),
    )


def _format_spans(spans: Column | str) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _train_and_score(
    spark: SparkSession,
    folder: str,
    held_out: Column,
    learn_score: Callable[[DataFrame, DataFrame], Column],
) -> DataFrame:
    docs = DOCUMENTS.read(spark, folder)
    score = learn_score(docs, LABELS.read(spark, folder).filter(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= DECISION_SCORE).cast("int"))
