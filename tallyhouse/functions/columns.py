"""Helpers for aliasing expressions, plus aggregates and label mappings shared across reports."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count_distinct,
    expr,
    lit,
    trim,
    try_divide,
    when,
)

Expression = Column | str
"""A column, or a Spark SQL expression such as ``"count_if(is_paid)"``."""

MONEY = "decimal(20,2)"
UNKNOWN = "-"


def as_column(expression: Expression) -> Column:
    """Convert a SQL expression string to a column; columns pass through unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def named(**expressions: Expression) -> list[Column]:
    """Alias each expression with its keyword, for ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def one_of(expression: str, values: Iterable[int | str]) -> Column:
    """Build an ``IN`` predicate with one ``expr`` call, regardless of the number of ``values``."""
    in_list = ", ".join(
        quoted(value) if isinstance(value, str) else str(value) for value in values
    )
    return expr(f"{expression} IN ({in_list})" if in_list else "false")


def _null_unless(value: Expression, where: Expression | None) -> Column:
    return (
        as_column(value) if where is None else when(as_column(where), as_column(value))
    )


def total(value: Expression, where: Expression | None = None) -> Column:
    """Sum over the rows that match ``where``, treating nulls and empty sums as 0."""
    return coalesce(F.sum(_null_unless(value, where)), lit(0))


def money_total(value: Expression, where: Expression | None = None) -> Column:
    """Return :func:`total` cast to the ``MONEY`` decimal type."""
    return total(value, where).cast(MONEY)


def distinct_count(value: Expression, where: Expression | None = None) -> Column:
    """Return the exact count of distinct non-null values in the rows that match ``where``."""
    return count_distinct(_null_unless(value, where))


def ratio(numerator: Expression, denominator: Expression) -> Column:
    """Divide without rounding; return 0 when the denominator is 0 or either operand is null."""
    quotient = try_divide(as_column(numerator).cast("double"), as_column(denominator))
    return coalesce(quotient, lit(0.0))


def or_default(value: Expression, default: Any) -> Column:
    """Replace nulls with the literal ``default``."""
    return coalesce(as_column(value), lit(default))


def fill_unknown(text: Expression, *, blank: bool = False) -> Column:
    """Replace null or empty strings with ``'-'``; with ``blank``, space-only strings too."""
    text = as_column(text)
    return when((trim(text) if blank else text) != "", text).otherwise(UNKNOWN)


def decode(code: Expression, labels: Mapping[Any, Any], default: Any = None) -> Column:
    """Map a code to its label. Each key of ``labels`` is a code, tuple of codes or ``range``."""
    code = as_column(code)
    decoded = lit(default)
    for key, label in reversed(list(labels.items())):
        if isinstance(key, range) and key.step == 1:
            matches = code.between(key.start, key.stop - 1)
        else:
            matches = (
                code.isin(*key) if isinstance(key, (tuple, range)) else code == key
            )
        decoded = when(matches, label).otherwise(decoded)
    return decoded


def matching_labels(conditions: Mapping[Any, Expression]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return array_compact(
        array(
            *(
                when(as_column(condition), label)
                for label, condition in conditions.items()
            )
        )
    )
