"""Exchange data with external tools: CSV exports and imports, and the price matrix."""

from pyspark.sql import DataFrame

from factorloom.functions.dates import format_trade_date, parse_compact_date
from factorloom.functions.sql import with_columns, select_columns
from factorloom.operators import constituents
from factorloom.operators.calendar import Calendar
from factorloom.operators.csv_lines import parse_bar_lines
from factorloom.operators.panel import (
    clean_panel_strict,
    clean_panel,
    panel_to_arrays,
    parse_panel,
)
from factorloom.plans.checks import quarantine_invalid_rows
from factorloom.plans.parallel import run_concurrently
from factorloom.sources.csv import (
    read_export,
    read_numbered_export,
    write_csv,
    write_sorted_csv,
)
from factorloom.sources.folders import Folder
from factorloom.sources.parquet import publish, overwrite_table
from factorloom.sources.schemas import (
    FUND_BARS,
    INDEX_BARS,
    KEY_COLUMNS,
    cast_to_schema,
)
from factorloom.sources.scratch import materialize
from factorloom.sources.warehouse import Warehouse

MEMBER_EXPORT_SCHEMA = {
    "seq_id": "bigint",
    "con_code": "string",
    "con_name": "string",
    "in_date": "string",
    "out_date": "string",
    "industry_code": "string",
    "industry_name": "string",
}
MAP_EXPORT_SCHEMA = {
    "con_code": "string",
    "etf_code": "string",
    "industry_code": "string",
    "is_first": "boolean",
    "in_kept_map": "boolean",
}


def export_industry_members(
    members_df: DataFrame, industries_df: DataFrame, target: Folder
) -> DataFrame:
    """Export the distinct members of the listed industries, and return the exported rows."""
    write_csv(
        cast_to_schema(
            constituents.label_industry_members(members_df.distinct(), industries_df),
            MEMBER_EXPORT_SCHEMA,
        ),
        target,
    )
    return read_export(target, MEMBER_EXPORT_SCHEMA)


def export_member_fund_map(
    members_df: DataFrame,
    industries_df: DataFrame,
    industry_funds_df: DataFrame,
    manual_map_df: DataFrame,
    target: Folder,
) -> DataFrame:
    """Export and return the derived stock-to-fund mapping, compared with the manually maintained one."""
    derived_map_df = constituents.build_member_fund_map(
        members_df, industries_df, industry_funds_df
    )
    write_csv(
        cast_to_schema(
            constituents.compare_with_manual_map(derived_map_df, manual_map_df),
            MAP_EXPORT_SCHEMA,
        ),
        target,
    )
    return read_export(target, MAP_EXPORT_SCHEMA)


def export_fund_bars(fund_bars_df: DataFrame, target: Folder) -> None:
    """Export the price file that the backtest reads, sorted by code and date."""
    bars_df = with_columns(
        clean_panel(fund_bars_df), trade_date=format_trade_date("trade_date")
    )
    write_sorted_csv(cast_to_schema(bars_df, FUND_BARS), target, KEY_COLUMNS)


def read_fund_bar_export(source: Folder) -> DataFrame:
    """Read the exported fund bars, with parsed dates and each row's ``row_no`` in the export."""
    return with_columns(
        read_numbered_export(source, FUND_BARS, KEY_COLUMNS),
        trade_date=parse_compact_date("trade_date"),
    )


def export_close_matrix(fund_bars_df: DataFrame, target: Folder) -> DataFrame:
    """Write each fund's close prices as an array over all dates, plus a separate table of those dates."""
    calendar = Calendar.of(parse_panel(fund_bars_df))
    arrays_df = panel_to_arrays(
        clean_panel_strict(fund_bars_df, ["close"]), "close", calendar
    )
    matrix_df, _ = run_concurrently(
        target.spark,
        lambda: publish(
            arrays_df.toDF("ts_code", "closes", "n_prices"), target / "closes"
        ),
        lambda: overwrite_table(calendar.frame().coalesce(1), target / "dates"),
    )
    return matrix_df


def import_index_csv(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the valid lines of incoming index CSV files, quarantine the rest, and return all rows with their status.

    ``lines_df`` comes from ``sources.text_lines``, which reads a folder of files or a table of their contents.
    """
    validated_df = materialize(
        with_columns(
            parse_bar_lines(lines_df, INDEX_BARS), line="IF(status = 'ok', NULL, line)"
        )
    )
    raw_lines_df = select_columns(
        validated_df, "file_id", "file_name", "line_no", "status", "line"
    )
    quarantine_invalid_rows(
        select_columns(validated_df, "status", *INDEX_BARS),
        raw_lines_df,
        warehouse,
        "index_csv",
    )
    return validated_df
