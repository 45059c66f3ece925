"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
SYLLABLES = ("ka", "lo", "mi", "tun", "ré", "vo", "zel", "ä", "pra", "st")
ENGLISH_STOPWORDS = ("the", "of", "and", "to", "in")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "variant",
        "key",
        "row",
        "copy",
        "name",
        "kept",
        "score",
        "size",
        "words",
        "position",
    ),
    *(
        "fingerprint",
        "count",
        "spans",
        "content",
        "found",
        "toxic",
        "_lookup_doc_id",
        "a.b",
    ),
)


def generate_text(
    seed: int, num_words: int, stopwords: Sequence[str] = ENGLISH_STOPWORDS
) -> str:
    """Generate synthetic text, sampling about a third of its words from ``stopwords``."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choice(stopwords)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5)))

    return " ".join(generate_word() for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace without using Spark."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column, blank, long and non-Latin texts, and duplicate ids and rows."""
    duplicate_text = generate_text(1, 80)
    return [
        (1, duplicate_text, "en", "web"),
        (1, duplicate_text, "en", "web"),
        (1, generate_text(2, 70), "en", "web"),
        (2, duplicate_text.replace("k", "K"), "en", "books"),
        (3, None, "en", "books"),
        (4, "", None, None),
        (5, " \t\n\x0b\x0c\r", "en", "web"),
        (6, generate_text(3, 25_000), "en", "wiki"),
        (
            7,
            "ÉCOLE Ünï 😀 漢字\xa0x\x00y\u2003z\n\n  <|endoftext|> it's,  done. ",
            "fr",
            "é",
        ),
        (8, "école ünï", "fr", None),
        (9, "a" * 3000, "en", "web"),
        (-10, "ab " * 400, "en", ""),
        (None, generate_text(4, 60), "en", "web"),
        (None, None, None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, lang, source)`` rows. The last two are optional."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    docs = spark.createDataFrame(table).repartition(3)
    return docs.withColumns(
        {name: F.lit(7) for name in CONFLICTING_COLUMN_NAMES if clashing}
    )


def to_sorted_tuples(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return sorted(map(tuple, rows), key=repr)
