"""Clean, combine, sample and reshape panel data."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from factorloom.functions.codes import is_valid_code
from factorloom.functions.dates import parse_compact_date
from factorloom.functions.numbers import finite_or_null
from factorloom.functions.sql import (
    aggregate,
    with_columns,
    with_column_once,
    select_columns,
    quoted,
    text,
)
from factorloom.operators.calendar import Calendar
from factorloom.operators.groups import Groups, profile_groups
from factorloom.sources.schemas import KEY_COLUMNS, Schema
from factorloom.sources.scratch import create_local_df


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Fail fast with a ValueError if any required columns are missing."""
    if missing := [name for name in required_columns if name not in df.columns]:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def conform_columns(
    df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply ``renames``, then select ``columns`` in order."""
    return select_columns(df.withColumnsRenamed(dict(renames or {})), *columns)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with NULL in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return with_columns(
        df, **{name: finite_or_null(quoted(name)) for name in float_columns}
    )


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL, NaN or infinite value in any ``subset`` column (all columns by default)."""
    dtypes = dict(df.dtypes)
    exprs = [
        (
            finite_or_null(quoted(name))
            if dtypes[name] in ("double", "float")
            else quoted(name)
        )
        for name in subset or df.columns
    ]
    return df.filter(" AND ".join(f"{expr} IS NOT NULL" for expr in exprs))


def parse_panel(stored_df: DataFrame) -> DataFrame:
    """Parse a stored panel's dates and nullify non-finite numbers, without deduplicating.

    String dates must be ``yyyyMMdd``; rows with an invalid date or a NULL code are dropped.
    """
    if dict(stored_df.dtypes)["trade_date"] == "string":
        stored_df = with_column_once(
            stored_df, "trade_date", parse_compact_date("trade_date")
        )
    return nullify_non_finite(drop_missing(stored_df, KEY_COLUMNS))


def clean_panel(stored_df: DataFrame) -> DataFrame:
    """Apply ``parse_panel`` and deduplicate by key, assuming rows with the same key are identical.

    Duplicates are collapsed before the shuffle, so heavily repeated rows do not cause skew.
    """
    return parse_panel(stored_df).dropDuplicates(list(KEY_COLUMNS))


def clean_panel_by_code(stored_df: DataFrame) -> DataFrame:
    """Clean a panel like ``clean_panel`` for per-instrument processing, saving a shuffle unless a code is a hot key.

    Rows per code are counted first. If every code fits in a task, deduplication reuses the shuffle
    and sort that time-series windows already require.
    """
    return profile_groups(stored_df, ["ts_code"]).unique(
        parse_panel(stored_df), "trade_date"
    )


def clean_panel_by_date(stored_df: DataFrame) -> tuple[DataFrame, Groups]:
    """Clean a panel for per-date processing, and return it with its profiled date groups."""
    parsed_df = parse_panel(stored_df)
    date_groups = profile_groups(parsed_df, ["trade_date"])
    return date_groups.unique(parsed_df, "ts_code"), date_groups


def unique_value_sql(column: str) -> str:
    """Return aggregate SQL for a column's single value per code and date. Conflicting values raise an error."""
    quoted_column = quoted(column)
    message = f"concat_ws(' ', {text(f'two different values of {column} for')}, ts_code, trade_date)"
    return f"IF(min({quoted_column}) < max({quoted_column}), raise_error({message}), max({quoted_column}))"


def clean_panel_strict(stored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clean external data like ``clean_panel``, but fail if duplicate keys have conflicting values."""
    return aggregate(
        parse_panel(stored_df),
        KEY_COLUMNS,
        **{name: unique_value_sql(name) for name in columns},
    )


def get_distinct_codes(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct valid codes in a column of a manually maintained list, as ``ts_code``."""
    return (
        select_columns(df, ts_code=quoted(column))
        .filter(is_valid_code("ts_code"))
        .distinct()
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with NULL."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def find_common_keys(left_df: DataFrame, right_df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column present in both inputs, aggregating before the shuffle."""
    tagged_df = select_columns(left_df, column, _side="0").union(
        select_columns(right_df, column, _side="1")
    )
    return (
        aggregate(tagged_df, [column], _both="min(_side) < max(_side)")
        .filter("_both")
        .drop("_both")
    )


def join_panels(
    left_df: DataFrame, right_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join on code and date. Both sides scale together, so neither is broadcast, even if small on disk."""
    return left_df.join(right_df.hint("merge"), list(KEY_COLUMNS), how)


def filter_new_rows(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return the rows of a batch whose key is not already stored."""
    return batch_df.join(select_columns(stored_df, *keys), list(keys), "left_anti")


def fill_missing_cases(
    summary_df: DataFrame,
    cases: Iterable[Sequence],
    schema: Schema,
    count_columns: Sequence[str],
) -> DataFrame:
    """Return one report row per case. Cases without data get 0 in ``count_columns`` and NULL elsewhere.

    ``summary_df`` identifies cases by the columns of ``schema``, or by their index in ``_case``.
    """
    indexed_cases = [(index, *case) for index, case in enumerate(cases)]
    all_cases_df = create_local_df(
        summary_df.sparkSession, indexed_cases, {"_case": "int", **schema}
    )
    join_keys = ["_case"] if "_case" in summary_df.columns else list(schema)
    return (
        all_cases_df.join(broadcast(summary_df), join_keys, "left")
        .drop("_case")
        .fillna(0, list(count_columns))
    )


def find_self_mapped_rows(
    df: DataFrame, left_column: str = "etf_code", right_column: str = "ts_code"
) -> DataFrame:
    """Return the rows where the two columns are equal, or no rows if ``left_column`` does not exist."""
    return df.filter(
        f"{quoted(left_column)} = {quoted(right_column)}"
        if left_column in df.columns
        else "false"
    )


def sort_panel(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Sort by code and date. With a limit, each task keeps only its top rows, avoiding a full sort."""
    sorted_df = df.orderBy(*KEY_COLUMNS)
    return sorted_df if limit is None else sorted_df.limit(limit)


def sample_keys(df: DataFrame, n: int = 5_000, seed: int = 42) -> DataFrame:
    """Sample exactly ``n`` distinct keys without replacement, or all keys if there are fewer.

    The keys with the smallest seeded hashes are selected, regardless of partitioning or duplicates.
    Only rows up to a hash threshold are shuffled; the threshold grows until it covers enough keys.
    """
    hash_space = 2**63
    hashed_df = with_columns(
        df, _ticket=f"shiftrightunsigned(xxhash64({seed}L, ts_code, trade_date), 1)"
    )
    threshold = max(1, 2 * n * hash_space // max(1, df.count()))
    while True:
        candidates_df = hashed_df.filter(
            f"_ticket <= {min(threshold, hash_space - 1)}L"
        ).dropDuplicates(list(KEY_COLUMNS))
        if threshold >= hash_space or candidates_df.count() >= n:
            return (
                candidates_df.orderBy("_ticket", *KEY_COLUMNS).limit(n).drop("_ticket")
            )
        threshold *= 4


def split_into_samples(
    df: DataFrame, sample_size: int = 5_000, seed: int = 42
) -> DataFrame:
    """Hash a stored panel's rows into random samples of about ``sample_size``, adding a zero-based ``sample_no``."""
    n_samples = max(1, round(df.count() / sample_size))
    return with_columns(
        df, sample_no=f"pmod(xxhash64({seed}L, ts_code, trade_date), {n_samples})"
    )


def pivot_panel(df: DataFrame, value_column: str, codes: Sequence[str]) -> DataFrame:
    """Pivot to one row per date and one column per given code. Conflicting values raise an error."""
    deduplicated_df = clean_panel_strict(
        df.filter(col("ts_code").isin(list(codes))), [value_column]
    )
    pivot_exprs = {
        code: f"max(IF(ts_code = {text(code)}, {quoted(value_column)}, NULL))"
        for code in codes
    }
    return aggregate(deduplicated_df, ["trade_date"], **pivot_exprs)


def panel_to_arrays(
    panel_df: DataFrame, value_column: str, calendar: Calendar
) -> DataFrame:
    """Return one row per code, with a calendar-aligned ``values`` array and its non-NULL count ``n_values``."""
    series_df = aggregate(
        calendar.number(panel_df).filter("day_no IS NOT NULL"),
        ["ts_code"],
        _cells=f"sort_array(collect_list(struct(day_no, double({quoted(value_column)}) AS value)))",
        _last="max(day_no)",
        n_values=f"count({quoted(value_column)})",
    )
    gap_padding = "array_repeat(double(NULL), cell.day_no - nvl(get(_cells, i - 1).day_no, -1) - 1)"
    padded_values = f"flatten(transform(_cells, (cell, i) -> concat({gap_padding}, array(cell.value))))"
    trailing_padding = f"array_repeat(double(NULL), {len(calendar)} - 1 - _last)"
    return select_columns(
        series_df,
        "ts_code",
        values=f"concat({padded_values}, {trailing_padding})",
        n_values="n_values",
    )
