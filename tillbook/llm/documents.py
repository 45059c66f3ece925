"""Document keys and word tokenization shared by the corpus operators.

Unless an operator documents otherwise, edge cases are handled as follows:

- Null text is treated as empty. Text is never truncated, regardless of length.
- A null ``doc_id`` is a valid id. Rows with the same id but different text are separate
  documents. Rows with the same id and text are each counted and get the same result.
- Extra input columns are never read, so their names cannot collide with an operator's own.
- Empty input produces an empty result with the usual schema.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.expressions import quoted

# ``variant`` is a hash of the text, used only to distinguish rows that share an id.
DOCUMENT_KEY = ("doc_id", "variant")

# Space, tab, line feed, vertical tab, form feed and carriage return, for use in a regex class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, for Python workers."""
    return F.make_valid_utf8(text_or_empty())


def key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, computed from ``doc_id`` and ``text``."""
    return [F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()).alias("variant")]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        lowercased
    )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def build_shingles(words: Column, shingle_size: int) -> Column:
    """Return all space-joined n-grams of ``shingle_size`` words, in order, including duplicates."""
    return let(
        words,
        lambda tokens: F.transform(
            index_range(F.size(tokens) - (shingle_size - 1)),
            lambda start: F.concat_ws(
                " ", *(tokens[start + offset] for offset in range(shingle_size))
            ),
        ),
    )


def lookup_documents(
    docs: DataFrame, key: Column, requests: DataFrame
) -> tuple[DataFrame, str]:
    """Join each row of ``requests`` to a single row of ``docs`` with the same ``key``.

    Returns a DataFrame with the columns of ``docs`` plus a struct holding the request row, and
    the name of that struct column.
    """
    prefix = "_" * max(map(len, docs.columns))
    key_col = f"{prefix}key"
    row_number_col = f"{prefix}copy"
    request_col = f"{prefix}request"
    non_text_cols = [quoted(name) for name in docs.columns if name != "text"]
    tie_breaker = F.struct(F.col("text").isNull(), *non_text_cols).cast("string")
    unique_docs = (
        docs.withColumn(key_col, key)
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tie_breaker)),
        )
        .filter(F.col(row_number_col) == 1)
    )
    keyed_requests = requests.select(
        F.col("key").alias(key_col), F.struct("*").alias(request_col)
    )
    return (
        unique_docs.join(keyed_requests, key_col).drop(key_col, row_number_col),
        request_col,
    )


def filter_documents_by_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``DOCUMENT_KEY`` in ``selected_keys``."""
    keys = selected_keys.select(F.struct(*DOCUMENT_KEY).alias("key")).distinct()
    matched_docs, request_col = lookup_documents(docs, F.struct(*key_columns()), keys)
    return matched_docs.drop(request_col)
