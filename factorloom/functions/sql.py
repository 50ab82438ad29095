"""Helpers for writing DataFrame transformations as Spark SQL expressions.

A SQL string reaches the JVM in one call, whereas the same expression built from ``Column``
operators costs a dozen calls per operator. For this library's wide factor plans, that
overhead exceeds the execution time on a few years of bars.
"""

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_TO_CURRENT_ROW = "ROWS UNBOUNDED PRECEDING"
FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
FRAME_ENTIRE_PARTITION = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format a number as an exact SQL double; a bare ``0.8`` would be parsed as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Format a string as an escaped SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def day(value: dt.date | None) -> str:
    """Format a date as a SQL literal, or ``None`` as a typed NULL."""
    return f"DATE '{value.isoformat()}'" if value else "CAST(NULL AS DATE)"


def over(by: Sequence[str], order: str = "", frame: str = "") -> str:
    """Build an ``OVER`` clause partitioned by the ``by`` columns."""
    clauses = [
        "PARTITION BY " + ", ".join(map(quoted, by)) if by else "",
        f"ORDER BY {order}" if order else "",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_column_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add or replace an expensive column, such as a parsed one, evaluating it only once per row.

    Spark inlines a projected expression into every downstream filter on it, but not a generator's output.
    """
    return with_columns(df, **{name: f"explode(array({expression}))"})


def select_columns(df: DataFrame, /, *keep: str, **expressions: str) -> DataFrame:
    """Select the named columns and append one column per keyword argument."""
    return df.selectExpr(*map(quoted, keep), *_alias_expressions(expressions))


def aggregate(df: DataFrame, by: Sequence[str], /, **expressions: str) -> DataFrame:
    """Group by the ``by`` columns and compute one aggregate per keyword argument."""
    return df.groupBy(*map(quoted, by)).agg(
        *map(F.expr, _alias_expressions(expressions))
    )


def stack(
    df: DataFrame,
    keep: Sequence[str],
    columns: Sequence[str],
    row_exprs: Iterable[Sequence[object]],
) -> DataFrame:
    """Unpivot each row into one row per entry of ``row_exprs``, which has an expression for each of ``columns``."""
    row_exprs = list(row_exprs)
    stack_args = ", ".join(str(expr) for row in row_exprs for expr in row)
    aliases = ", ".join(map(quoted, columns))
    return df.selectExpr(
        *map(quoted, keep), f"stack({len(row_exprs)}, {stack_args}) AS ({aliases})"
    )


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]
