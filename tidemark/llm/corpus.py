"""Corpus table definitions and column expressions shared by all document operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<double>")


def whole_text(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, which preserves offsets and length."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def content_digest() -> Column:
    """Return the SHA-256 digest of a document's text."""
    return F.unhex(F.sha2(whole_text(), 256))


def document_key() -> Column:
    """Return a non-null key that identifies a document even if its id is duplicated or null."""
    return F.struct("doc_id", F.xxhash64("doc_id", whole_text()).alias("fingerprint"))


def with_row_struct(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add the given columns, nesting the input columns in a ``row`` struct to avoid collisions."""
    aliased = (column.alias(name) for name, column in columns.items())
    return docs.select(F.struct("*").alias("row"), *aliased)


def array_sum(values: Column, data_type: str = "bigint") -> Column:
    """Return the sum of an array's elements, or 0 if it is empty."""
    return F.aggregate(
        values, F.lit(0).cast(data_type), lambda total, value: total + value
    )
