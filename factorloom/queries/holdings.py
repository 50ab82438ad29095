"""Fund and industry metrics derived from their constituent stocks."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.sql import select_columns
from factorloom.operators import constituents
from factorloom.operators.ingest import deduplicate_bars, filter_valid_bars
from factorloom.plans import factor_model, refresh
from factorloom.plans.parallel import run_concurrently
from factorloom.queries.inputs import AS_OF, PREVIOUS_LOAD_DATE, Inputs
from factorloom.sources.schemas import KEY_COLUMNS
from factorloom.sources.tables import Period


def loss_ratio_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the loss ratio table: the share of each fund's constituents that declined on each date."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse(Period.MONTH)
    factor_model.build_loss_ratios(warehouse, inputs.read("stock_bars"))
    return select_columns(
        warehouse.loss_ratios.read(), *constituents.FUND_DATE_KEYS, "loss_ratio"
    )


def loss_ratio_refresh(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Run the nightly stock load and return the old and new values of the affected loss ratios."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    bars = inputs.read("stock_bars")
    run_concurrently(
        spark,
        lambda: warehouse.stock_bars.replace(bars),
        lambda: factor_model.build_loss_ratios(warehouse, bars),
    )
    feed = inputs.read("stock_feed")
    mapping = inputs.read("stock_fund_map")
    changes = refresh.run_nightly_stock_job(warehouse, feed, mapping, as_of)
    return select_columns(
        changes, *constituents.FUND_DATE_KEYS, "n_added", "old_loss_ratio", "loss_ratio"
    )


def point_in_time_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's daily loss ratio using its membership as of that date."""
    inputs = Inputs(spark, data_dir)
    return constituents.compute_point_in_time_loss_ratio(
        inputs.read("stock_bars"), inputs.read("member_feed")
    )


def constituent_momentum_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each stock's 21-bar momentum among the constituents of its fund."""
    return constituents.rank_constituent_momentum(
        Inputs(spark, data_dir).typed("stock_bars")
    )


def bottom_up_fund_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the factor model's stock scores into fund scores."""
    return constituents.compute_bottom_up_fund_scores(
        Inputs(spark, data_dir).typed("stock_bars")
    )


def industry_score_board(
    spark: SparkSession, data_dir: str, board_date: dt.date = PREVIOUS_LOAD_DATE
) -> DataFrame:
    """Return the listed industries with their funds' latest score and loss ratio, ranked by score."""
    table_names = ("industries", "industry_funds", "outside_scores", "stock_bars")
    return constituents.build_industry_scoreboard(
        *map(Inputs(spark, data_dir).read, table_names), board_date
    )


def fund_index_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely each fund tracks its industry index."""
    inputs = Inputs(spark, data_dir)
    index_bars = deduplicate_bars(
        select_columns(
            filter_valid_bars(inputs.read("index_feed")),
            *KEY_COLUMNS,
            "seq_id",
            "pct_change"
        )
    )
    return constituents.compute_fund_index_tracking(
        inputs.read("industry_funds"), inputs.panel("fund_bars"), index_bars
    )


def fund_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of funds with shared holdings. Funds in a group aren't independent picks."""
    return constituents.find_fund_overlap_groups(
        Inputs(spark, data_dir).read("stock_fund_map")
    )
