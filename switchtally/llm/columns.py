"""Shared column expressions for text cleaning, tokenisation and row keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 in a text column and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def split_on_whitespace(text: Column, delimiters: str = "\t\n\v\f\r") -> Column:
    """Split text on spaces and any character in ``delimiters``, keeping empty tokens."""
    # Splitting on a single literal character avoids the regex engine and is much faster.
    for delimiter in delimiters:
        text = F.replace(text, F.lit(delimiter), F.lit(" "))
    return F.split(text, " ")


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(split_on_whitespace(text), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if it is used inside an array lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def optimizer_barrier(value: Column) -> Column:
    """Wrap a select expression so the optimiser cannot inline it into downstream filters and projections."""
    return F.explode_outer(F.array(value))


def row_key(*extra_columns: str) -> Column:
    """Build a row key that sorts by ``doc_id`` (nulls last), then by a hash of the text and ``extra_columns``.

    Only duplicate rows share a key. The key is never null, so an equi-join on it drops no rows.
    """
    hash_inputs = [
        expr
        for name in ("text", *extra_columns)
        for expr in (F.col(name), F.isnull(name))
    ]
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(*hash_inputs).alias("version"),
    )


def to_keyed_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each document as a ``key`` and a ``row`` struct, avoiding name collisions with temporary columns."""
    return docs.select(row_key(*extra_columns).alias("key"), F.struct("*").alias("row"))


def one_row_per(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping an arbitrary row. Spark drops most duplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return rows.withColumn("turn", row_number).filter(F.col("turn") == 1).drop("turn")


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Compute the exact ceiling division of non-negative integers."""
    return F.call_function("div", dividend.cast("long") + divisor - 1, F.lit(divisor))
