"""Streaming queries that run until all available files in the input directory are processed."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.sql import aggregate, select_columns
from factorloom.operators.panel import filter_new_rows, parse_panel
from factorloom.plans.factor_model import build_factors
from factorloom.plans.parallel import run_concurrently
from factorloom.queries.inputs import Inputs
from factorloom.sources.schemas import BAR_FACTORS, KEY_COLUMNS
from factorloom.sources.scratch import materialize
from factorloom.streaming import bars, monitors, signals


def stream_index_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index bar table written by the stream, including late-arriving bars."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    feed_df = inputs.stream("index_feed")
    industries_df = inputs.read("industries")
    bars.stream_index_load(feed_df, industries_df, warehouse).awaitTermination()
    return warehouse.index_bars.read()


def stream_stock_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that the stock stream adds to the existing table, including late-arriving bars."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    warehouse.stock_bars.replace(inputs.read("stock_bars"))
    feed_df = inputs.stream("stock_feed")
    mapping_df = inputs.read("stock_fund_map")
    bars.stream_stock_load(feed_df, mapping_df, warehouse).awaitTermination()
    return filter_new_rows(warehouse.stock_bars.read(), inputs.read("stock_bars"))


def stream_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's daily loss ratio, computed from the stock bars received so far."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    feed_df = inputs.stream("stock_feed")
    mapping_df = inputs.read("stock_fund_map")
    bars.stream_loss_ratios(feed_df, mapping_df, warehouse).awaitTermination()
    return warehouse.loss_ratios.read()


def stream_fund_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factor rows inserted (``is_new``) or updated as a result of incoming fund bars."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    history_df = inputs.read("fund_bars")
    run_concurrently(
        spark,
        lambda: warehouse.fund_bars.replace(history_df),
        lambda: build_factors(warehouse, history_df),
    )
    bars.stream_fund_factors(inputs.stream("fund_feed"), warehouse).awaitTermination()

    new_keys_df = materialize(
        select_columns(
            parse_panel(filter_new_rows(warehouse.fund_bars.read(), history_df)),
            *KEY_COLUMNS,
            is_new="true"
        )
    )
    start_dates_df = aggregate(new_keys_df, ["ts_code"], since="min(trade_date)")
    updated_df = (
        warehouse.factors.read()
        .join(start_dates_df, "ts_code")
        .filter("trade_date >= since")
    )
    flagged_df = updated_df.join(new_keys_df, list(KEY_COLUMNS), "left").fillna(
        False, ["is_new"]
    )
    return select_columns(flagged_df, *KEY_COLUMNS, "is_new", *BAR_FACTORS)


def stream_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final long signals after all scores have been processed."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    signals.stream_signals(
        inputs.stream("outside_scores"), warehouse
    ).awaitTermination()
    return warehouse.long_signals.read()


def stream_load_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingested trade date and close for each stock."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    monitors.stream_load_marks(
        inputs.stream("stock_feed"), warehouse
    ).awaitTermination()
    return warehouse.load_marks.read()


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of late-arriving index bars and unparseable dates, grouped by arrival hour."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    monitors.stream_arrival_monitor(
        inputs.stream("index_feed"), warehouse
    ).awaitTermination()
    return warehouse.hourly_arrivals.read()
