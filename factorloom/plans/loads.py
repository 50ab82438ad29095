"""Load raw feed bars into the index, fund and stock tables.

``codes`` is the universe to load, as returned by ``operators.panel.get_distinct_codes``. Incremental jobs
are idempotent: they can be interrupted and rerun without losing or duplicating bars.
"""

import datetime as dt
import logging
from functools import partial

from pyspark.sql import DataFrame

from factorloom.functions.dates import format_trade_date
from factorloom.functions.sql import with_columns, select_columns, text
from factorloom.operators import ingest
from factorloom.operators.constituents import get_stock_fund_mapping
from factorloom.operators.panel import (
    filter_new_rows,
    union_batches,
    get_distinct_codes,
)
from factorloom.plans.parallel import run_concurrently
from factorloom.sources.csv import read_reference_list
from factorloom.sources.folders import Folder
from factorloom.sources.market import Market
from factorloom.sources.schemas import STOCK_FUND_MAP
from factorloom.sources.scratch import materialize, scratch_scope
from factorloom.sources.tables import LoadResult, Table
from factorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_full_load(
    table: Table,
    feed: DataFrame,
    codes: DataFrame,
    as_of: dt.date,
    years: int = ingest.HISTORY_YEARS,
) -> int:
    """Overwrite an index or fund table with the bars in the lookback window and return the row count.

    The table is only modified once the new bars are known to be readable and non-empty.
    """
    n_rows = table.replace_unless_empty(
        _select_table_columns(
            ingest.select_full_load_bars(feed, codes, as_of, years), table
        )
    )
    log.info(
        "%s: %s",
        table.folder.name,
        f"replaced by {n_rows} rows" if n_rows else "nothing landed",
    )
    return n_rows


def update_bars(
    table: Table,
    feed: DataFrame,
    codes: DataFrame,
    as_of: dt.date,
    per_code: bool = False,
) -> LoadResult:
    """Append bars newer than the table's latest date, or each code's latest date if ``per_code`` is set."""

    def select_pending_bars() -> DataFrame:
        existing_bars = table.read() if per_code else table.read_newest()
        pending_ranges = ingest.pending_ranges(codes, existing_bars, as_of, per_code)
        return _select_table_columns(
            ingest.select_incremental_bars(feed, pending_ranges), table
        )

    return table.load(select_pending_bars)


def update_stock_bars(
    table: Table, feed: DataFrame, mapping: DataFrame, as_of: dt.date
) -> LoadResult:
    """Incrementally load each mapped stock from its own latest date, adding the fund code to new bars."""
    return update_bars(
        table, feed, get_stock_fund_mapping(mapping), as_of, per_code=True
    )


def load_from_lists(
    warehouse: Warehouse,
    feeds: Market,
    industry_list: Folder,
    fund_list: Folder,
    stock_list: Folder,
    as_of: dt.date,
) -> DataFrame:
    """Run the nightly index, fund and stock loads for the codes in three manually maintained CSV lists.

    Returns a load summary per ``kind`` and listed code, including codes with no new bars.
    """
    codes_by_kind = {
        "index": get_distinct_codes(
            read_reference_list(industry_list, {"ts_code": "string"}), "ts_code"
        ),
        "fund": get_distinct_codes(
            read_reference_list(fund_list, {"etf_code": "string"}), "etf_code"
        ),
        "stock": get_stock_fund_mapping(
            read_reference_list(stock_list, STOCK_FUND_MAP)
        ),
    }
    tables = {
        "index": warehouse.index_bars,
        "fund": warehouse.fund_bars,
        "stock": warehouse.stock_bars,
    }

    def load_and_summarize(kind: str) -> DataFrame:
        codes = materialize(codes_by_kind[kind])
        result = update_bars(
            tables[kind],
            feeds.read(f"{kind}_feed"),
            codes,
            as_of,
            per_code=kind == "stock",
        )
        return with_columns(
            ingest.summarize_load_by_code(codes, result.rows), kind=text(kind)
        )

    summary = union_batches(
        *run_concurrently(
            feeds.spark, *(partial(load_and_summarize, kind) for kind in codes_by_kind)
        )
    )
    return select_columns(
        summary,
        "kind",
        "ts_code",
        "etf_code",
        "n_added",
        "first_date",
        "last_date",
        "last_close",
    )


def insert_new_rows(table: Table, df: DataFrame) -> LoadResult:
    """Append rows whose key is not in the table, regardless of date. ``df`` must have unique keys."""
    with scratch_scope():
        batch = materialize(_select_table_columns(df, table))
        return table.load(
            lambda: filter_new_rows(batch, table.read_beside(batch), table.keys)
        )


def backfill_stock_bars(
    table: Table, feed: DataFrame, mapping: DataFrame
) -> LoadResult:
    """Insert late-arriving bars that the nightly load skips because they predate a stock's latest bar."""
    return table.load(
        lambda: ingest.find_late_bars(
            ingest.get_mapped_stock_bars(feed, mapping), table.read()
        )
    )


def merge_stock_corrections(
    table: Table, feed: DataFrame, mapping: DataFrame
) -> LoadResult:
    """Upsert feed bars, replacing each stored bar with its latest version from the source."""
    valid_bars = ingest.filter_valid_bars(feed)
    return table.load(
        lambda: ingest.find_corrections(
            valid_bars, table.read_beside(valid_bars), mapping
        )
    )


def build_fetch_requests(
    stock_bars: DataFrame,
    mapping: DataFrame,
    fund_bars: DataFrame,
    industry_funds: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Return the date range still to fetch for each stock and fund, in the data source's date format."""
    stock_ranges = ingest.pending_ranges(
        get_stock_fund_mapping(mapping), stock_bars, as_of, per_code=True
    )
    fund_ranges = ingest.pending_ranges(
        get_distinct_codes(industry_funds, "etf_code"), fund_bars, as_of, per_code=False
    )
    return select_columns(
        union_batches(
            with_columns(stock_ranges, kind="'stock'"),
            with_columns(fund_ranges, kind="'fund'"),
        ),
        "kind",
        "ts_code",
        "latest_date",
        start_date=format_trade_date("start_date"),
        end_date=format_trade_date("end_date"),
    )


def _select_table_columns(df: DataFrame, table: Table) -> DataFrame:
    if table.schema["trade_date"] == "string":
        df = with_columns(df, trade_date=format_trade_date("trade_date"))
    return select_columns(df, *table.schema)
