"""General helpers for building columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(text: str) -> str:
    """Escape and quote a string as an SQL literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def is_among(expression: str, values: Iterable[str]) -> Column:
    """Build an IN predicate for an SQL expression in one JVM call; ``isin`` makes several per value."""
    return F.expr(f"{expression} IN ({', '.join(map(quoted, values)) or 'NULL'})")


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    After a plain ``withColumns``, predicate pushdown inlines the expression into every filter on its
    result. A generator that yields exactly one row acts as an optimizer barrier. The values are
    computed before it because only a projection benefits from common subexpression elimination.
    """
    computed_df = rows.withColumns(
        {f"_{name}": column for name, column in columns.items()}
    )
    struct_fields = ", ".join(f"_{name} AS {name}" for name in columns)
    return computed_df.selectExpr(
        *(f"`{name}`" for name in rows.columns),
        f"inline(array(struct({struct_fields})))",
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array, preserving their order."""
    labels = (F.when(condition, label) for label, condition in conditions.items())
    return F.array_compact(F.array(*labels))


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def rollup_label(column: Column | str) -> Column:
    """Cast a grouping column to a string label, using 'ALL' for rollup total rows."""
    return F.coalesce(as_column(column).cast("string"), F.lit("ALL"))
