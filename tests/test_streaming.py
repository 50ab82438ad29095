"""Streaming tests that split the input across files, with a restart and a micro-batch replay in between."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from factorloom.operators.factors import build_factor_table
from factorloom.operators.panel import clean_panel, filter_new_rows
from factorloom.plans.factor_model import build_factors
from factorloom.queries import streams_sql
from factorloom.sources.market import Market
from factorloom.sources.schemas import SCORES
from factorloom.streaming import bars, monitors, signals
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    day,
    collect_sorted_rows,
    run_sql,
)


class LandingZone:
    """Landing directory for the input files of one streaming source."""

    def __init__(self, spark, root: Path, name: str) -> None:
        self.market = Market(spark, str(root))
        self.name = name
        self.folder = root / f"{name}.parquet"
        self.folder.mkdir(parents=True)

    def deliver(self, arrow_table: pa.Table) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(arrow_table, self.folder / f"{file_index}.parquet")
        os.utime(
            self.folder / f"{file_index}.parquet", (1e9 + file_index, 1e9 + file_index)
        )

    def stream(self):
        return self.market.stream(self.name, files_per_batch=1)


@pytest.fixture
def run_with_replay(spark, market, warehouse, tmp_path):
    def run(name: str, start_query, shuffled: bool = False) -> None:
        source_table = pq.read_table(market.location(name).path)
        landing = LandingZone(spark, tmp_path / "landing", name)
        indices = (
            np.random.default_rng(0).permutation(len(source_table))
            if shuffled
            else np.arange(len(source_table))
        )
        first_indices, second_indices = np.split(indices, [2 * len(source_table) // 3])
        landing.deliver(source_table.take(first_indices))
        start_query(landing.stream()).awaitTermination()

        # Delete the checkpoint's commit files so the micro-batch is replayed, as it would be after a crash.
        commit_files = list(Path(warehouse.root.path).glob("progress/*/commits/*0*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        landing.deliver(
            source_table.take(np.append(second_indices, first_indices[::5]))
        )
        query = start_query(landing.stream())
        query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [0, 1]
        assert not list(Path(warehouse.root.path).glob("*/_changes/*"))

    return run


def test_index_load(market, warehouse, run_with_replay):
    industries_df = market.read("industries")
    run_with_replay(
        "index_feed",
        lambda feed_df: bars.stream_index_load(feed_df, industries_df, warehouse),
    )
    assert_tables_equal(
        warehouse.index_bars.read(), run_sql(market.path, streams_sql.STREAM_INDEX_LOAD)
    )


def test_stock_load(market, warehouse, run_with_replay):
    existing_df = market.read("stock_bars")
    mapping_df = market.read("stock_fund_map")
    warehouse.stock_bars.replace(existing_df)
    run_with_replay(
        "stock_feed",
        lambda feed_df: bars.stream_stock_load(feed_df, mapping_df, warehouse),
    )
    expected = run_sql(market.path, streams_sql.STREAM_STOCK_LOAD)
    assert_tables_equal(
        filter_new_rows(warehouse.stock_bars.read(), existing_df), expected
    )
    assert warehouse.stock_bars.read().count() == existing_df.count() + len(expected)


def test_loss_ratios(market, warehouse, run_with_replay):
    mapping_df = market.read("stock_fund_map")
    run_with_replay(
        "stock_feed",
        lambda feed_df: bars.stream_loss_ratios(feed_df, mapping_df, warehouse),
    )
    assert_tables_equal(
        warehouse.loss_ratios.read(),
        run_sql(market.path, streams_sql.STREAM_LOSS_RATIO),
    )


def test_fund_factors(market, warehouse, run_with_replay):
    warehouse.fund_bars.replace(market.read("fund_bars"))
    build_factors(warehouse, market.read("fund_bars"))
    run_with_replay(
        "fund_feed", lambda feed_df: bars.stream_fund_factors(feed_df, warehouse)
    )
    assert_tables_equal(
        warehouse.factors.read(),
        build_factor_table(clean_panel(warehouse.fund_bars.read())),
    )
    new_rows = run_sql(
        market.path, f"FROM ({streams_sql.STREAM_FUND_FACTORS}) WHERE is_new"
    )
    assert warehouse.fund_bars.read().count() == market.read("fund_bars").count() + len(
        new_rows
    )


def test_signals(market, warehouse, run_with_replay):
    run_with_replay(
        "outside_scores",
        lambda scores_df: signals.stream_signals(scores_df, warehouse),
        shuffled=True,
    )
    assert_tables_equal(
        warehouse.long_signals.read(), run_sql(market.path, streams_sql.STREAM_SIGNALS)
    )


def test_late_arriving_scores_replace_and_retract_signals(spark, warehouse, tmp_path):
    landing = LandingZone(spark, tmp_path / "landing", "outside_scores")
    batches = [
        ({"A": 1, "B": 2, "C": 3, "D": 9}, [("D", 4)]),
        ({"E": 50}, [("E", 5)]),
        ({"F": None}, []),
    ]
    for scores, expected in batches:
        landing.deliver(
            make_arrow_table(
                SCORES, [(code, day(0), score) for code, score in scores.items()]
            )
        )
        signals.stream_signals(landing.stream(), warehouse).awaitTermination()
        assert (
            collect_sorted_rows(warehouse.long_signals.read(), "ts_code", "n_funds")
            == expected
        )


def test_load_watermarks(market, warehouse, run_with_replay):
    run_with_replay(
        "stock_feed",
        lambda feed_df: monitors.stream_load_marks(feed_df, warehouse),
        shuffled=True,
    )
    assert_tables_equal(
        warehouse.load_marks.read(), run_sql(market.path, streams_sql.STREAM_LOAD_MARKS)
    )


def test_arrival_monitor(market, warehouse, run_with_replay):
    run_with_replay(
        "index_feed",
        lambda feed_df: monitors.stream_arrival_monitor(feed_df, warehouse),
        shuffled=True,
    )
    assert_tables_equal(
        warehouse.hourly_arrivals.read(),
        run_sql(market.path, streams_sql.STREAM_ARRIVAL_MONITOR),
    )
