"""Synthetic text and edge-case rows for the tests. All languages here are fictional."""

import random

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "aa": ["ka", "to", "mi", "na", "shi", "ru", "ko", "ya"],
    "bb": ["sch", "ung", "keit", "ver", "ein", "ö", "ber", "lich"],
    "cc": ["eau", "é", "ment", "oi", "que", "elle", "aux", "on"],
}
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key node root digest keep kept lines words ids start position count n_dropped score "
    "blob_id findings label lot first part shard size"
).split()


def generate_words(count: int, seed, lang: str = "aa") -> list[str]:
    rng = random.Random(f"{seed}{lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(count: int, seed, lang: str = "aa") -> str:
    return " ".join(generate_words(count, seed, lang))


LONG_TEXT = "\n".join(generate_text(100, f"long{line}") for line in range(2_000))
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (903, "12 + 34 = 46 !"),
    (904, "Ünï😀côde\x00 İß x y 中文\r\n"),
    (905, LONG_TEXT),
    (906, "x" * 100_000),
    (907, generate_text(30, "twice")),
    (907, generate_text(30, "twice")),
    (908, generate_text(30, "one")),
    (908, generate_text(30, "other")),
    (None, generate_text(30, "nameless")),
    (None, None),
]


def documents(spark, rows, num_partitions: int = 3):
    """Create a documents DataFrame with extra columns whose names collide with operator columns."""
    conflicting_exprs = (f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    return (
        create_df(spark, DOCS_SCHEMA, rows)
        .coalesce(num_partitions)
        .selectExpr("*", *conflicting_exprs)
    )


def create_padded_documents(spark, rows):
    """Create documents with a 20 kB random payload column, so any shuffle shows in the metrics."""
    padded_rows = [
        (*row, random.Random(n).randbytes(20_000)) for n, row in enumerate(rows)
    ]
    return create_df(
        spark, "doc_id bigint, text string, attachment binary", padded_rows
    )


def evaluate_column(spark, column, rows) -> list:
    """Evaluate a column expression on ``text`` and return the results in row order."""
    return (
        documents(spark, rows)
        .select(column.alias("value"))
        .toArrow()["value"]
        .to_pylist()
    )
