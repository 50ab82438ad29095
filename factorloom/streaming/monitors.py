"""Streaming jobs that monitor feed freshness and quality. Rows may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from factorloom.functions.dates import utc_date, utc_hour
from factorloom.functions.sql import aggregate, with_columns, select_columns
from factorloom.operators.ingest import filter_valid_bars, parse_feed
from factorloom.plans.loads import insert_new_rows
from factorloom.sources.scratch import materialize, collect_to_local_df
from factorloom.sources.warehouse import Warehouse
from factorloom.streaming.runner import start_stream


def load_marks(feed_df: DataFrame) -> DataFrame:
    """Return each code's load watermark: its latest trade date, with the close from that date's last delivery."""
    watermark_expr = "max(struct(trade_date AS latest_date, seq_id, close, fetched_at))"
    return aggregate(
        filter_valid_bars(feed_df), ["ts_code"], mark=watermark_expr
    ).selectExpr("ts_code", "mark.*")


def stream_load_marks(
    feed_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the load watermarks updated by each micro-batch. The state store holds one row per code."""

    def process_batch(batch_df: DataFrame) -> None:
        warehouse.load_marks.upsert(materialize(batch_df))

    return start_stream(
        load_marks(feed_df),
        warehouse.progress("load_marks"),
        process_batch,
        trigger_interval,
        "update",
    )


def hourly_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Count total, invalid-date and late (by a day or more) rows per UTC arrival hour, with the maximum delay."""
    delays_df = with_columns(
        arrivals_df,
        hour_start=utc_hour("fetched_at"),
        delay=f"datediff({utc_date('fetched_at')}, trade_date)",
    )
    return aggregate(
        delays_df,
        ["hour_start"],
        n_rows="count(*)",
        n_bad_date="count_if(trade_date IS NULL)",
        n_late="count_if(delay > 0)",
        max_delay_days="max(delay)",
    )


def stream_arrival_monitor(
    feed_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Keep the ``hourly_arrivals`` table up to date. Duplicate deliveries of a row are counted once."""
    arrivals_table = warehouse.arrivals

    def refresh_hourly_counts(changes_df: DataFrame) -> None:
        hour_expr = utc_hour("fetched_at")
        affected_hours_df = select_columns(changes_df, hour_start=hour_expr).distinct()
        arrivals_df = with_columns(
            arrivals_table.read_beside(changes_df), hour_start=hour_expr
        )
        # Safe to broadcast and collect: there is at most one row per calendar hour.
        warehouse.hourly_arrivals.upsert(
            collect_to_local_df(
                hourly_arrivals(
                    arrivals_df.join(broadcast(affected_hours_df), "hour_start")
                )
            )
        )

    def process_batch(batch_df: DataFrame) -> None:
        insert_new_rows(
            arrivals_table,
            select_columns(parse_feed(batch_df), *arrivals_table.schema).distinct(),
        )
        arrivals_table.follow("hourly_arrivals", refresh_hourly_counts)
        arrivals_table.expire()

    warehouse.hourly_arrivals.folder.create()
    return start_stream(
        feed_df, warehouse.progress("arrival_monitor"), process_batch, trigger_interval
    )
