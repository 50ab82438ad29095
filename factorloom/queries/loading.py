"""Full and incremental loads of index, fund and stock bars."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.sql import select_columns
from factorloom.operators import ingest
from factorloom.operators.panel import parse_panel, get_distinct_codes
from factorloom.plans import loads
from factorloom.queries.inputs import AS_OF, PREVIOUS_LOAD_DATE, Inputs
from factorloom.sources.schemas import BAR_NUMERIC_COLUMNS, KEY_COLUMNS
from factorloom.sources.tables import Period, Table


def index_bars_full_load(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Overwrite the index bar table with three years of bars for the listed industries and return it."""
    inputs = Inputs(spark, data_dir)
    table = inputs.new_warehouse(Period.MONTH).index_bars
    loads.run_full_load(
        table, inputs.read("index_feed"), _get_listed_indices(inputs), as_of
    )
    return table.read()


def fund_bars_full_load(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Overwrite the fund bar table with three years of bars for the listed funds and return it."""
    inputs = Inputs(spark, data_dir)
    table = inputs.new_warehouse(Period.MONTH).fund_bars
    loads.run_full_load(
        table, inputs.read("fund_feed"), _get_listed_funds(inputs), as_of
    )
    return parse_panel(table.read())


def index_bars_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index bar table after two nightly runs: an initial load and an incremental load."""
    inputs = Inputs(spark, data_dir)
    table = inputs.new_warehouse(Period.MONTH).index_bars
    for load_date in (PREVIOUS_LOAD_DATE, AS_OF):
        feed = ingest.filter_feed_as_of(inputs.read("index_feed"), load_date)
        loads.update_bars(table, feed, _get_listed_indices(inputs), load_date)
    return table.read()


def fund_bars_update(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Append fund bars newer than the table's high-water mark and return the appended rows."""
    inputs = Inputs(spark, data_dir)
    table = inputs.new_warehouse(Period.MONTH).fund_bars
    table.replace(inputs.read("fund_bars"))
    load_result = loads.update_bars(
        table, inputs.read("fund_feed"), _get_listed_funds(inputs), as_of
    )
    return parse_panel(load_result.rows.drop("action"))


def stock_bars_update(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Append stock bars newer than each stock's high-water mark and return the appended rows."""
    return loads.update_stock_bars(
        *_prepare_stock_load_inputs(spark, data_dir, Period.MONTH), as_of
    ).rows.drop("action")


def stock_bars_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps before each stock's high-water mark with late-arriving bars and return those bars."""
    return loads.backfill_stock_bars(
        *_prepare_stock_load_inputs(spark, data_dir, Period.MONTH)
    ).rows.drop("action")


def stock_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest source version of each stock bar and return the updated and inserted rows."""
    load_result = loads.merge_stock_corrections(
        *_prepare_stock_load_inputs(spark, data_dir, Period.DAY)
    )
    return select_columns(
        load_result.rows, *KEY_COLUMNS, "action", *BAR_NUMERIC_COLUMNS, "etf_code"
    )


def pending_ranges(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the date range still to be fetched from the data source for each stock and fund."""
    table_names = ("stock_bars", "stock_fund_map", "fund_bars", "industry_funds")
    return loads.build_fetch_requests(
        *map(Inputs(spark, data_dir).read, table_names), as_of
    )


def unified_feed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all rows of the index, fund and stock feeds into a common schema."""
    inputs = Inputs(spark, data_dir)
    return ingest.union_feeds(
        index=inputs.read("index_feed"),
        fund=inputs.read("fund_feed"),
        stock=inputs.read("stock_feed"),
    )


def _get_listed_indices(inputs: Inputs) -> DataFrame:
    return get_distinct_codes(inputs.read("industries"), "ts_code")


def _get_listed_funds(inputs: Inputs) -> DataFrame:
    return get_distinct_codes(inputs.read("industry_funds"), "etf_code")


def _prepare_stock_load_inputs(
    spark: SparkSession, data_dir: str, period: Period
) -> tuple[Table, DataFrame, DataFrame]:
    """Return a working copy of the stock bar table, the stock feed and the stock-to-fund mapping."""
    inputs = Inputs(spark, data_dir)
    table = inputs.new_warehouse(period).stock_bars
    table.replace(inputs.read("stock_bars"))
    return table, inputs.read("stock_feed"), inputs.read("stock_fund_map")
