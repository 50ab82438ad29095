"""Tests for full builds of the stored tables and incremental refreshes after a load."""

import pytest

from factorloom.functions.sql import with_columns
from factorloom.operators.constituents import loss_ratio
from factorloom.operators.factors import build_factor_table
from factorloom.operators.ic import build_ic_table
from factorloom.operators.panel import clean_panel
from factorloom.operators.scoring import score_table
from factorloom.operators.signals import build_signal_table
from factorloom.plans import factor_model, loads, refresh
from factorloom.queries.inputs import AS_OF
from factorloom.queries.scoring_sql import BARS_TO_SIGNALS
from factorloom.settings import IcRule
from factorloom.sources.schemas import FUND_BARS, ICS, PANEL
from tests.support import (
    assert_tables_equal,
    list_data_files,
    day,
    frame,
    run_sql,
    stopped,
)


def test_interrupted_build_resumes_and_retried_refresh_matches_full_rebuild(
    market, warehouse
):
    with stopped(factor_model, "build_scores"):
        factor_model.bars_to_signals(market.location("fund_bars"), warehouse)
    completed_files = list_data_files(warehouse.factors) | list_data_files(
        warehouse.ics
    )
    signals = factor_model.bars_to_signals(market.location("fund_bars"), warehouse)
    assert (
        list_data_files(warehouse.factors) | list_data_files(warehouse.ics)
        == completed_files
    )
    assert_tables_equal(signals, run_sql(market.path, BARS_TO_SIGNALS))

    warehouse.fund_bars.replace(market.read("fund_bars"))
    job_args = (
        warehouse,
        market.read("fund_feed"),
        market.read("industry_funds"),
        AS_OF,
    )
    january_files = {
        name for name in list_data_files(warehouse.scores) if "202501" in name
    }
    with stopped(refresh, "score_table"):
        refresh.run_nightly_fund_job(*job_args)
    refresh.run_nightly_fund_job(*job_args)

    factors = warehouse.factors.read()
    ics = warehouse.ics.read()
    scores = warehouse.scores.read()
    assert_tables_equal(
        factors, build_factor_table(clean_panel(warehouse.fund_bars.read()))
    )
    assert_tables_equal(ics, build_ic_table(factors))
    assert_tables_equal(scores, score_table(factors, ics))
    assert_tables_equal(warehouse.signals.read(), build_signal_table(scores))

    score_files = list_data_files(warehouse.scores)
    assert refresh.run_nightly_fund_job(*job_args).n_rows == 0
    assert list_data_files(warehouse.scores) == score_files > january_files
    with pytest.raises(ValueError, match="built with other settings"):
        refresh.refresh_scores(warehouse, IcRule(lag=1))


def test_rejects_bars_missing_required_columns(market, warehouse):
    with pytest.raises(ValueError, match="missing columns: high"):
        factor_model.bars_to_signals(market.location("outside_scores"), warehouse)


def test_detects_new_factor_columns_and_reports_unusable_factors(
    spark, market, warehouse
):
    factors = with_columns(
        build_factor_table(clean_panel(market.read("fund_bars"))),
        own="bias_10d",
        empty="double(NULL)",
    )
    warehouse.factors.with_schema(dict(factors.dtypes)).replace(factors)
    factor_model.build_ics(warehouse)
    ic_counts = dict(warehouse.ics.read().groupBy("factor").count().collect())
    assert ic_counts["own"] == ic_counts["bias_10d"]
    warehouse.ics.append(frame(spark, ICS, [("A", day(0), "retired", 0.5)]))
    assert factor_model.build_scores(warehouse) == ["empty", "retired"]


def test_factor_populated_only_on_earlier_dates_is_not_reported(spark, warehouse):
    schema = {**PANEL, "ended": "double", "empty": "double"}
    warehouse.factors.with_schema(schema).replace(
        frame(spark, schema, [("A", day(0), 1.0), ("A", day(1))])
    )
    warehouse.ics.replace(
        frame(spark, ICS, [("A", day(0), "ended", 0.5), ("A", day(0), "empty", 0.5)])
    )
    assert factor_model.build_scores(warehouse) == ["empty"]


@pytest.mark.parametrize("codes_in_filter", [0, 1])
def test_refresh_lookback_spans_gaps_and_preserves_custom_columns(
    spark, warehouse, monkeypatch, codes_in_filter
):
    monkeypatch.setattr(refresh, "_CODES_IN_FILTER", codes_in_filter)

    def make_bars(day_offsets, close=lambda n: 10.0 + n % 7):
        records = [
            {"ts_code": "A", "trade_date": f"{day(n):%Y%m%d}", "close": close(n)}
            for n in day_offsets
        ]
        return frame(spark, FUND_BARS, records)

    history = make_bars(range(30)).union(
        make_bars(range(400, 430), close=lambda n: None)
    )
    warehouse.fund_bars.replace(history)
    factors = with_columns(build_factor_table(clean_panel(history)), own="1D")
    warehouse.factors.with_schema(dict(factors.dtypes)).replace(factors)

    loads.insert_new_rows(warehouse.fund_bars, clean_panel(make_bars([399, 430])))
    refresh.refresh_factors(warehouse)
    stored_factors = warehouse.factors.as_stored().read()
    assert_tables_equal(
        stored_factors.drop("own"),
        build_factor_table(clean_panel(warehouse.fund_bars.read())),
    )
    assert stored_factors.filter("own = 1").count() == 60


def test_loss_ratios_recover_after_interruption_and_reflect_corrections(
    market, warehouse
):
    inputs = (market.read("stock_feed"), market.read("stock_fund_map"))
    warehouse.stock_bars.replace(market.read("stock_bars"))
    factor_model.build_loss_ratios(warehouse, market.read("stock_bars"))
    with stopped(refresh, "refresh_loss_ratios"):
        refresh.run_nightly_stock_job(warehouse, *inputs, AS_OF)
    loads.merge_stock_corrections(warehouse.stock_bars, *inputs)

    assert not refresh.run_nightly_stock_job(warehouse, *inputs, AS_OF).isEmpty()
    assert_tables_equal(
        warehouse.loss_ratios.read(), loss_ratio(warehouse.stock_bars.read())
    )
    assert refresh.refresh_loss_ratios(warehouse).isEmpty()
