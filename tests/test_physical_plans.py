"""Tests for the physical plan properties that the pipeline relies on at scale."""

import datetime as dt
import re

import pytest

from factorloom.operators import backtest, scoring
from factorloom.operators.constituents import compute_bottom_up_fund_scores, loss_ratio
from factorloom.operators.cross_section import filter_top_n, add_zscores
from factorloom.operators.factors import build_factor_table
from factorloom.operators.ic import add_rolling_ic
from factorloom.operators.ingest import (
    deduplicate_bars,
    filter_feed_as_of,
    filter_valid_bars,
)
from factorloom.operators.panel import (
    clean_panel_by_date,
    clean_panel_by_code,
    parse_panel,
)
from factorloom.operators.signals import build_signal_table
from factorloom.sources.scratch import materialize
from tests.support import day, settings


@pytest.fixture
def plan(spark, capsys):
    def explain(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
            df.explain()
        plan_text = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan_text
        )
        return plan_text

    return explain


def extract_shuffle_keys(plan_text: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan_text)
    ]


def test_deduplication_factors_label_and_ic_share_one_shuffle_and_sort(market, plan):
    plan_text = plan(
        add_rolling_ic(
            build_factor_table(clean_panel_by_code(market.read("fund_bars")))
        )
    )
    assert extract_shuffle_keys(plan_text) == [["ts_code"]]
    assert plan_text.count("Sort [") == 1


def test_signal_steps_share_one_shuffle_for_small_cross_sections(market, plan):
    signals_df = build_signal_table(*clean_panel_by_date(market.read("outside_scores")))
    assert extract_shuffle_keys(plan(signals_df)) == [["trade_date"]]


def test_hot_key_is_partially_deduplicated_before_shuffle(market, plan, tiny_tasks):
    plan_text = plan(clean_panel_by_code(market.read("fund_bars")))
    assert extract_shuffle_keys(plan_text) == [["ts_code", "trade_date"]]
    assert re.search(r"Exchange hash.*\n.*partial_first", plan_text)


def test_zscores_shuffle_only_partial_aggregates(market, plan):
    plan_text = plan(add_zscores(market.read("outside_scores"), ["etf_score"]))
    assert len(extract_shuffle_keys(plan_text)) == 1
    assert (
        re.search(r"Exchange hash.*\n.*partial_avg", plan_text)
        and "BroadcastHashJoin" in plan_text
    )


def test_top_n_and_bar_deduplication_reduce_rows_before_shuffle(market, plan):
    top_n_plan = plan(filter_top_n(market.read("outside_scores"), "etf_score"))
    assert re.search(r"Exchange hash.*\n.*WindowGroupLimit .* 20, Partial", top_n_plan)
    dedup_plan = plan(deduplicate_bars(filter_valid_bars(market.read("stock_feed"))))
    assert re.search(r"Exchange hash.*\n.*partial_min_by", dedup_plan)


def test_backtest_grid_and_windows_share_one_shuffle_by_fund(market, plan):
    picks_df = market.read("outside_scores").selectExpr(
        "ts_code", "trade_date", "etf_score > 0 AS picked"
    )
    equity_curves_df = backtest.simulate_accounts(
        backtest.align_panels(parse_panel(market.read("fund_bars")), picks_df)
    )
    assert extract_shuffle_keys(
        plan(backtest.compute_account_performance(equity_curves_df))
    ) == [["ts_code"], ["ts_code", "trade_date"]]


def test_date_string_is_parsed_once_across_filters(market, plan):
    bars_df = parse_panel(market.read("fund_bars")).filter(
        "trade_date BETWEEN '2025-01-01' AND '2025-03-01'"
    )
    assert plan(bars_df).count("RLIKE") == 1


def test_scans_use_column_pruning_predicate_pushdown_and_partition_pruning(
    market, warehouse, plan
):
    warehouse.stock_bars.replace(market.read("stock_bars"))
    recent_df = warehouse.stock_bars.read(since=dt.date(2025, 6, 4))
    plan_text = plan(loss_ratio(recent_df))
    assert (
        "ReadSchema: struct<trade_date:date,pct_chg:double,etf_code:string>"
        in plan_text
    )
    assert re.search(r"PushedFilters: \[.*IsNotNull\(etf_code\)", plan_text)
    assert (
        min(path.split("/")[-2] for path in recent_df.inputFiles())
        == "trade_day=20250604"
    )


def test_as_of_filter_is_pushed_down_to_scan(market, plan):
    assert re.search(
        r"PushedFilters: \[.*LessThan\(fetched_at",
        plan(filter_feed_as_of(market.read("index_feed"), day(0))),
    )


def test_bottom_up_scores_scan_shuffle_and_window_stock_bars_once(
    market, plan, monkeypatch
):
    materialized_plans = []
    monkeypatch.setattr(
        scoring,
        "materialize",
        lambda df: materialized_plans.append(plan(df)) or materialize(df),
    )
    downstream_plan = plan(
        compute_bottom_up_fund_scores(parse_panel(market.read("stock_bars")))
    )
    (upstream_plan,) = materialized_plans
    assert (
        extract_shuffle_keys(upstream_plan) == [["ts_code"]]
        and upstream_plan.count("FileScan") == upstream_plan.count("Sort [") == 1
    )
    assert "stock_bars" not in downstream_plan and "lag(" not in downstream_plan
