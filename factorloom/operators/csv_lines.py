"""Strict validation of incoming CSV lines. Spark's CSV reader coerces or nulls malformed values."""

from pyspark.sql import DataFrame

from factorloom.functions.dates import parse_plain_date
from factorloom.functions.numbers import finite_or_null
from factorloom.functions.sql import with_columns, select_columns, quoted
from factorloom.sources.schemas import KEY_COLUMNS, Schema

# Possessive quantifiers prevent backtracking, so matching is linear in the line length.
_FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_DECIMAL_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def parse_bar_lines(lines_df: DataFrame, schema: Schema) -> DataFrame:
    """Parse each non-empty line after the header into a ``status`` and, if 'ok', typed values.

    The error statuses, in order of precedence, are 'bad_shape' (wrong number of fields or malformed
    quoting), 'bad_key' (missing code or invalid date) and 'bad_number'. Empty fields and ``nan``
    become NULL, and whitespace is not trimmed.
    """
    split_df = with_columns(
        lines_df.filter("line_no > 1 AND line != ''"), _fields=_split_fields_sql("line")
    )

    raw_columns = {name: f"_text{index}" for index, name in enumerate(schema)}
    raw_df = with_columns(
        split_df,
        **{
            raw_columns[name]: _null_if_missing_sql(f"get(_fields, {i})")
            for i, name in enumerate(schema)
        },
    )
    typed_df = with_columns(
        raw_df,
        **{
            name: _try_cast_sql(raw_columns[name], dtype)
            for name, dtype in schema.items()
        },
    )

    has_null_key = " OR ".join(f"{name} IS NULL" for name in KEY_COLUMNS)
    has_cast_error = " OR ".join(
        f"{raw_columns[name]} IS NOT NULL AND {quoted(name)} IS NULL" for name in schema
    )
    validated_df = with_columns(
        typed_df,
        status=(
            f"CASE WHEN nvl(size(_fields), 0) != {len(schema)} THEN 'bad_shape'"
            f" WHEN {has_null_key} THEN 'bad_key' WHEN {has_cast_error} THEN 'bad_number' ELSE 'ok' END"
        ),
    )
    value_exprs = {name: f"IF(status = 'ok', {quoted(name)}, NULL)" for name in schema}
    return select_columns(validated_df, *lines_df.columns, "status", **value_exprs)


def _split_fields_sql(line: str) -> str:
    """Return SQL that splits a line into unquoted fields, or yields NULL if its quoting is malformed."""
    unquote_expr = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')"""
        rf" WHEN {line} || ',' RLIKE r'^(?:{_FIELD_PATTERN},)++\z'"
        f" THEN transform(regexp_extract_all({line} || ',', '{_FIELD_PATTERN},'), f -> {unquote_expr}) END"
    )


def _null_if_missing_sql(field: str) -> str:
    return f"IF({field} IN ('', 'nan'), NULL, {field})"


def _try_cast_sql(field: str, dtype: str) -> str:
    if dtype == "date":
        return parse_plain_date(field)
    if dtype == "double":
        double_expr = finite_or_null(f"try_cast({field} AS DOUBLE)")
        return f"IF({field} RLIKE r'{_DECIMAL_PATTERN}', {double_expr}, NULL)"
    return f"try_cast({field} AS {dtype})"
