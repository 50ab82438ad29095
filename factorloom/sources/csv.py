"""Read external CSV files and write directories of CSV part files, all UTF-8 with a header row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, expr

from factorloom.functions.dates import parse_trade_date
from factorloom.functions.sql import (
    FRAME_TO_CURRENT_ROW,
    aggregate,
    with_columns,
    with_column_once,
    over,
    select_columns,
    quoted,
    text,
)
from factorloom.sources.folders import Folder
from factorloom.sources.parquet import check_safe_to_overwrite
from factorloom.sources.schemas import Schema, to_ddl

# Use RFC 4180 quoting and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Marker file for exports with multiline fields. These are the only exports that aren't splittable.
_LINE_BREAKS = "_LINE_BREAKS"

# Spark pads part file numbers to five digits; beyond that, filename order no longer matches row order.
_MAX_SORTED_FILES = 100_000

# Each row's source file and block, plus an index that is consecutive within the block.
_POSITION_COLUMNS = {
    "_file": "_metadata.file_path",
    "_block": "_metadata.file_block_start",
    "_row": f"monotonically_increasing_id() % {2**33}",
}


def read_csv(
    source: Folder, schema: Schema, line_breaks: bool | None = None
) -> DataFrame:
    """Read the columns in ``schema`` from a CSV file or directory, matching them by header name.

    Accepts any column order, extra columns, a byte-order mark and CRLF line endings. Missing columns and
    invalid numbers raise an error. Empty fields, and dates in neither ``yyyyMMdd`` nor ISO format, are
    read as NULL. Large files are split across tasks unless ``line_breaks`` indicates multiline fields.
    """
    return _cast_fields(
        _read_raw_fields(source, list(schema), line_breaks).drop(*_POSITION_COLUMNS),
        schema,
    )


def read_panel(source: Folder, value_columns: Sequence[str]) -> DataFrame:
    """Read ``ts_code``, ``trade_date`` and numeric columns with ``read_csv``, dropping rows without a valid date.

    Raises ``ValueError`` if the input has rows but no valid dates, since it is probably the wrong file.
    """
    df = read_csv(
        source,
        {
            "ts_code": "string",
            "trade_date": "date",
            **dict.fromkeys(value_columns, "double"),
        },
    )
    valid_df = df.filter("trade_date IS NOT NULL")
    if valid_df.isEmpty() and not df.isEmpty():
        raise ValueError(f"{source.path} has no readable trade_date")
    return with_columns(valid_df, ts_code="nvl(ts_code, '')")


def read_reference_list(source: Folder, schema: Schema) -> DataFrame:
    """Read a manually maintained list like ``read_csv``, treating ``nan`` as NULL and allowing multiline fields.

    If ``schema`` includes ``line_no``, it is set to the row number across all files in filename order.
    """
    columns = [name for name in schema if name != "line_no"]
    raw_df = _read_raw_fields(source, columns, line_breaks=True)
    if "line_no" in schema:
        raw_df = _add_row_numbers(raw_df, "line_no")
    nan_to_null_exprs = {name: f"nullif({quoted(name)}, 'nan')" for name in columns}
    return select_columns(
        _cast_fields(with_columns(raw_df, **nan_to_null_exprs), schema), *schema
    )


def write_csv(df: DataFrame, target: Folder) -> None:
    """Overwrite a CSV export. Every part file has a header, and NULLs are written as empty fields."""
    check_safe_to_overwrite(target)
    concat_args = ", ".join(
        ["''", *(quoted(name) for name, dtype in df.dtypes if dtype == "string")]
    )
    observation = Observation()
    observed_df = df.observe(
        observation,
        expr(rf"bool_or(concat_ws({concat_args}) RLIKE '[\r\n]') AS line_breaks"),
    )
    observed_df.write.mode("overwrite").options(
        **CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=0
    ).csv(target.path)
    if observation.get["line_breaks"]:
        target.touch(_LINE_BREAKS)


def write_sorted_csv(df: DataFrame, target: Folder, order: Sequence[str]) -> None:
    """Overwrite a CSV export so that reading its files in filename order yields rows sorted by ``order``."""
    sort_columns = list(map(quoted, order))
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_SORTED_FILES
    ):
        sorted_df = df.repartitionByRange(
            _MAX_SORTED_FILES, *sort_columns
        ).sortWithinPartitions(*sort_columns)
    else:
        sorted_df = df.orderBy(*sort_columns)
    write_csv(sorted_df, target)


def read_export(
    source: Folder, schema: Schema, non_null_columns: Sequence[str] = ()
) -> DataFrame:
    """Read an export written by ``write_csv``, failing on a header mismatch or malformed record.

    CSV can't distinguish empty strings from NULL. Both are read as NULL, except in ``non_null_columns``.
    """
    reader = source.spark.read.options(
        **CSV_OPTIONS, lineSep="\n", enforceSchema=False, mode="FAILFAST"
    )
    df = reader.csv(
        source.path, to_ddl(schema), multiLine=(source / _LINE_BREAKS).exists()
    )
    return with_columns(
        df, **{name: f"coalesce({quoted(name)}, '')" for name in non_null_columns}
    )


def read_numbered_export(
    source: Folder, schema: Schema, non_null_columns: Sequence[str] = ()
) -> DataFrame:
    """Read an export with ``read_export`` and add ``row_no``, the row number across all files in filename order."""
    return _add_row_numbers(
        with_columns(
            read_export(source, schema, non_null_columns), **_POSITION_COLUMNS
        ),
        "row_no",
    )


def _read_raw_fields(
    source: Folder, columns: Sequence[str], line_breaks: bool | None
) -> DataFrame:
    """Read the given columns as strings, along with ``_POSITION_COLUMNS``."""
    if line_breaks is None:
        line_breaks = (source / _LINE_BREAKS).exists()
    df = source.spark.read.options(**CSV_OPTIONS).csv(
        source.path, multiLine=line_breaks, enforceSchema=False
    )
    header_map = {name.strip('\ufeff"'): name for name in df.columns}
    if missing_columns := [name for name in columns if name not in header_map]:
        raise ValueError(
            f"{source.path} lacks the columns: {', '.join(missing_columns)}"
        )
    return select_columns(
        df, **{name: quoted(header_map[name]) for name in columns}, **_POSITION_COLUMNS
    )


def _cast_fields(df: DataFrame, schema: Schema) -> DataFrame:
    for name, dtype in schema.items():
        column = quoted(name)
        if dtype == "date":
            df = with_column_once(df, name, parse_trade_date(column))
        elif dtype != "string":
            error_expr = (
                f"raise_error(concat({text(f'{name} is not a number: ')}, {column}))"
            )
            df = with_columns(
                df,
                **{
                    name: f"IF({column} IS NULL, NULL, nvl(try_cast({column} AS {dtype}), {error_expr}))"
                },
            )
    return df


def _add_row_numbers(df: DataFrame, output_column: str) -> DataFrame:
    """Add 1-based row numbers without shuffling the rows, using a first pass to count the rows per block."""
    block_keys = ["_file", "_block"]
    block_sizes_df = aggregate(df, block_keys, _size="count(*)", _last="max(_row)")
    offsets_df = select_columns(
        block_sizes_df,
        *block_keys,
        _shift=f"sum(_size) {over([], ', '.join(block_keys), FRAME_TO_CURRENT_ROW)} - _last",
    )
    # Safe to broadcast: one row per block is no more than Spark already holds to plan the scan.
    return with_columns(
        df.join(broadcast(offsets_df), block_keys), **{output_column: "_row + _shift"}
    ).drop(*_POSITION_COLUMNS, "_shift")
