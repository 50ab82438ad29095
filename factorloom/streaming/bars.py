"""Streaming ingestion of bars. Files must arrive in ``seq_id`` order for deduplication to keep the first delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from factorloom.operators.ingest import (
    deduplicate_bars,
    get_mapped_stock_bars,
    filter_valid_bars,
)
from factorloom.operators.panel import get_distinct_codes
from factorloom.plans.loads import insert_new_rows
from factorloom.plans.refresh import refresh_factors, refresh_loss_ratios
from factorloom.sources.warehouse import Warehouse
from factorloom.streaming.runner import start_stream


def stream_index_load(
    feed_df: DataFrame,
    industries_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Insert each bar of a listed industry exactly once, including late bars that the nightly load skips."""
    codes_df = get_distinct_codes(industries_df, "ts_code")

    def process_batch(batch_df: DataFrame) -> None:
        bars_df = deduplicate_bars(filter_valid_bars(batch_df))
        insert_new_rows(
            warehouse.index_bars, bars_df.join(codes_df, "ts_code", "left_semi")
        )
        warehouse.index_bars.expire()

    return start_stream(
        feed_df, warehouse.progress("index_load"), process_batch, trigger_interval
    )


def stream_stock_load(
    feed_df: DataFrame,
    mapping_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Insert each bar of a mapped stock exactly once, however late it arrives."""

    def process_batch(batch_df: DataFrame) -> None:
        insert_new_rows(
            warehouse.stock_bars, get_mapped_stock_bars(batch_df, mapping_df)
        )
        warehouse.stock_bars.expire()

    return start_stream(
        feed_df, warehouse.progress("stock_load"), process_batch, trigger_interval
    )


def stream_loss_ratios(
    feed_df: DataFrame,
    mapping_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load stock bars like ``stream_stock_load`` and upsert the loss ratios affected by each micro-batch."""

    def process_batch(batch_df: DataFrame) -> None:
        insert_new_rows(
            warehouse.stock_bars, get_mapped_stock_bars(batch_df, mapping_df)
        )
        refresh_loss_ratios(warehouse)
        warehouse.stock_bars.expire()

    warehouse.loss_ratios.folder.create()
    return start_stream(
        feed_df, warehouse.progress("loss_ratios"), process_batch, trigger_interval
    )


def stream_fund_factors(
    feed_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Insert each fund bar exactly once and upsert its factors. A late bar also updates subsequent factor rows."""

    def process_batch(batch_df: DataFrame) -> None:
        insert_new_rows(
            warehouse.fund_bars, deduplicate_bars(filter_valid_bars(batch_df))
        )
        refresh_factors(warehouse)
        warehouse.fund_bars.expire()

    warehouse.factors.folder.create()
    return start_stream(
        feed_df, warehouse.progress("fund_factors"), process_batch, trigger_interval
    )
