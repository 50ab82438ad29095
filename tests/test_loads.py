import datetime as dt

import pytest

from factorloom.operators import ingest
from factorloom.operators.panel import parse_panel, get_distinct_codes
from factorloom.plans import loads
from factorloom.sources.schemas import FUND_BARS, FUND_FEED
from tests.support import list_data_files, frame, collect_sorted_rows

AS_OF = dt.date(2025, 6, 27)


def fund_feed(spark, *bars):
    records = [
        {"seq_id": n, "request_code": code, "trade_date": date, "close": close}
        for n, (code, date, close) in enumerate(bars)
    ]
    return frame(spark, FUND_FEED, records[::-1]).drop("ts_code")


@pytest.fixture
def codes(spark):
    return get_distinct_codes(
        frame(spark, {"etf_code": "string"}, [("A",), ("B",), ("A",), ("nan",)]),
        "etf_code",
    )


@pytest.fixture
def funds(spark, warehouse):
    warehouse.fund_bars.replace(
        frame(
            spark, FUND_BARS, [("A", "20250618"), ("B", "20250610"), ("B", "99999999")]
        )
    )
    return warehouse.fund_bars


def test_full_load_keeps_first_record_per_key_within_lookback_window(
    spark, funds, codes
):
    feed_df = fund_feed(
        spark,
        ("A", "20220626", 1.0),
        ("A", "2022-06-27", None),
        ("A", "20220627", 3.0),
        ("B", "2025-06-27 00:00:00", 4.0),
        ("B", "20250628", 5.0),
        ("nan", "20250627", 6.0),
    )
    assert loads.run_full_load(funds, feed_df, codes, AS_OF) == 2
    stored_rows = collect_sorted_rows(funds.read(), "ts_code", "trade_date", "close")
    assert stored_rows == [("A", "20220627", None), ("B", "20250627", 4.0)]


def test_empty_load_leaves_table_unchanged(spark, funds, codes):
    files_before = list_data_files(funds)
    feed_df = fund_feed(spark, ("unlisted", "20250620", 1.0))
    assert loads.run_full_load(funds, feed_df, codes, AS_OF) == 0
    assert loads.update_bars(funds, feed_df, codes, AS_OF).n_rows == 0
    assert list_data_files(funds) == files_before


@pytest.mark.parametrize(("per_code", "added"), [(False, [2.0]), (True, [2.0, 3.0])])
def test_lagging_fund_catches_up_only_with_per_code_watermarks(
    spark, funds, codes, per_code, added
):
    feed_df = fund_feed(
        spark, ("A", "20250617", 1.0), ("A", "20250619", 2.0), ("B", "20250611", 3.0)
    )
    result = loads.update_bars(funds, feed_df, codes, AS_OF, per_code)
    assert [close for (close,) in collect_sorted_rows(result.rows, "close")] == added
    assert ingest.get_latest_date(funds.read()) == dt.date(2025, 6, 19)
    assert loads.update_bars(funds, feed_df, codes, AS_OF, per_code).n_rows == 0


def test_compute_pending_ranges(spark, codes):
    stored_df = frame(spark, FUND_BARS, [("A", "20250627")])
    assert collect_sorted_rows(ingest.pending_ranges(codes, stored_df, AS_OF)) == [
        ("B", None, dt.date(2024, 6, 27), AS_OF)
    ]
    assert ingest.pending_ranges(codes, stored_df, AS_OF, per_code=False).isEmpty()
    initial_ranges_df = ingest.pending_ranges(
        codes, stored_df.limit(0), AS_OF, per_code=False
    )
    assert (
        collect_sorted_rows(initial_ranges_df, "start_date")
        == [(dt.date(2022, 6, 27),)] * 2
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda *inputs: loads.update_stock_bars(*inputs, AS_OF),
        loads.backfill_stock_bars,
        loads.merge_stock_corrections,
    ],
    ids=["update", "backfill", "corrections"],
)
def test_stock_jobs_persist_reported_rows_and_are_idempotent(market, warehouse, job):
    def index_by_key(df):
        return {
            row[:2]: row for row in collect_sorted_rows(parse_panel(df).drop("action"))
        }

    table = warehouse.stock_bars
    inputs = (market.read("stock_feed"), market.read("stock_fund_map"))
    table.replace(market.read("stock_bars"))
    result = job(table, *inputs)
    changes = index_by_key(result.rows)
    assert result.n_rows == len(changes) > 0
    expected = index_by_key(market.read("stock_bars")) | changes
    assert collect_sorted_rows(parse_panel(table.read())) == [
        expected[key] for key in sorted(expected)
    ]

    files_before = list_data_files(table)
    assert job(table, *inputs).n_rows == 0
    assert list_data_files(table) == files_before
