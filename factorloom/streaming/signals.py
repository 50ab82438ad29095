"""Streaming job that keeps the long signals table up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from factorloom.functions.sql import aggregate, select_columns
from factorloom.operators.calendar import broadcast_join_on_date
from factorloom.operators.panel import clean_panel
from factorloom.operators.signals import build_signal_table
from factorloom.plans.loads import insert_new_rows
from factorloom.plans.refresh import read_rows_for_dates
from factorloom.settings import SignalRule
from factorloom.sources.scratch import materialize, collect_to_local_df
from factorloom.sources.warehouse import Warehouse
from factorloom.streaming.runner import start_stream


def stream_signals(
    scores_df: DataFrame,
    warehouse: Warehouse,
    config: SignalRule = SignalRule(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Recompute the signals for each date that receives a new score, which may retract earlier signals."""
    scores_table = warehouse.arrived_scores

    def refresh_long_signals(changes_df: DataFrame) -> None:
        affected_dates_df = collect_to_local_df(
            select_columns(changes_df, "trade_date").distinct()
        )
        stored_scores_df = read_rows_for_dates(scores_table, affected_dates_df)
        fund_counts_df = aggregate(stored_scores_df, ["trade_date"], n_funds="count(*)")
        signals_df = build_signal_table(stored_scores_df, rule=config).filter(
            "signal = 1"
        )
        warehouse.long_signals.upsert(
            materialize(broadcast_join_on_date(signals_df, fund_counts_df)),
            scope=affected_dates_df,
        )

    def process_batch(batch_df: DataFrame) -> None:
        insert_new_rows(scores_table, clean_panel(batch_df))
        scores_table.follow("long_signals", refresh_long_signals)
        scores_table.expire()

    warehouse.long_signals.folder.create()
    return start_stream(
        scores_df, warehouse.progress("signals"), process_batch, trigger_interval
    )
