"""Incrementally refresh derived tables after a load, recomputing only the rows affected by new bars.

Each refresh consumes the journal of its bar table. It picks up every load that it hasn't fully
processed, so it can be interrupted, rerun or run long after the load.
"""

import datetime as dt

from pyspark.sql import DataFrame

from factorloom.functions import indicators
from factorloom.functions.sql import aggregate, day, with_columns, select_columns
from factorloom.operators.calendar import broadcast_join_on_date
from factorloom.operators.constituents import FUND_DATE_KEYS, loss_ratio
from factorloom.operators.factors import (
    LOOKBACK_BARS,
    add_factors,
    get_factor_names,
    build_factor_table,
)
from factorloom.operators.ic import ic_to_long, add_rolling_ic
from factorloom.operators.panel import clean_panel, parse_panel, get_distinct_codes
from factorloom.operators.scoring import score_table
from factorloom.operators.signals import build_signal_table
from factorloom.plans.factor_model import export_table
from factorloom.plans.loads import update_bars, update_stock_bars
from factorloom.settings import IcRule, SignalRule
from factorloom.sources.schemas import (
    FACTORS,
    KEY_COLUMNS,
    LOSS_RATIOS,
    create_empty_df,
)
from factorloom.sources.scratch import materialize, collect_to_local_df, scratch_scope
from factorloom.sources.tables import LoadResult, Table
from factorloom.sources.warehouse import Warehouse

LOSS_RATIO_CHANGES_SCHEMA = {
    **LOSS_RATIOS,
    "n_added": "bigint",
    "old_loss_ratio": "double",
}

# Maximum number of codes to push down as a scan filter. Above this, only the join filters the rows.
_CODES_IN_FILTER = 1_000


def run_nightly_stock_job(
    warehouse: Warehouse, feed: DataFrame, mapping: DataFrame, as_of: dt.date
) -> DataFrame:
    """Load new stock bars, then upsert and return the affected loss ratios."""
    update_stock_bars(warehouse.stock_bars, feed, mapping, as_of)
    return refresh_loss_ratios(warehouse)


def run_nightly_fund_job(
    warehouse: Warehouse,
    feed: DataFrame,
    industry_funds: DataFrame,
    as_of: dt.date,
    ic_config: IcRule = IcRule(),
    signal_config: SignalRule = SignalRule(),
) -> LoadResult:
    """Load new fund bars and refresh the factor model tables."""
    result = update_bars(
        warehouse.fund_bars, feed, get_distinct_codes(industry_funds, "etf_code"), as_of
    )
    refresh_factors(warehouse)
    refresh_scores(warehouse, ic_config, signal_config)
    return result


def run_nightly_signal_job(
    warehouse: Warehouse,
    feed: DataFrame,
    industry_funds: DataFrame,
    as_of: dt.date,
    ic_config: IcRule = IcRule(),
    signal_config: SignalRule = SignalRule(),
) -> LoadResult:
    """Run ``run_nightly_fund_job``, then export the signals table to CSV."""
    result = run_nightly_fund_job(
        warehouse, feed, industry_funds, as_of, ic_config, signal_config
    )
    export_table(warehouse, warehouse.signals)
    return result


def refresh_loss_ratios(warehouse: Warehouse) -> DataFrame:
    """Upsert loss ratios for the funds and dates with new stock bars, and return the old and new values."""
    bars_table = warehouse.stock_bars
    ratios_table = warehouse.loss_ratios
    group_keys = list(FUND_DATE_KEYS)

    def merge_batch(batch: DataFrame) -> DataFrame:
        ratios_table.recover()
        affected_groups = aggregate(
            batch, group_keys, n_added="count_if(action = 'insert')"
        )
        old_ratios = select_columns(
            ratios_table.read_beside(batch), *group_keys, old_loss_ratio="loss_ratio"
        )
        new_ratios = loss_ratio(bars_table.read_beside(batch)).join(
            affected_groups, group_keys
        )
        changes = materialize(new_ratios.join(old_ratios, group_keys, "left"))
        ratios_table.upsert(changes)
        return changes

    return bars_table.follow("loss_ratios", merge_batch) or create_empty_df(
        warehouse.root.spark, LOSS_RATIO_CHANGES_SCHEMA
    )


def refresh_factors(warehouse: Warehouse) -> None:
    """Upsert each fund's factors from its earliest new bar onward, preserving custom columns."""

    def merge_batch(batch: DataFrame) -> None:
        warehouse.factors.recover()
        table = warehouse.factors.as_stored()
        bars = _read_with_lookback(
            warehouse.fund_bars, batch, LOOKBACK_BARS, counted="close IS NOT NULL"
        )
        updates = build_factor_table(bars, keep=["since"]).filter("trade_date >= since")
        if custom_columns := [name for name in table.schema if name not in FACTORS]:
            updates = add_factors(
                updates,
                select_columns(
                    table.read_beside(updates), *KEY_COLUMNS, *custom_columns
                ),
            )
        table.upsert(materialize(updates))

    with scratch_scope():
        warehouse.fund_bars.follow("factors", merge_batch)


def refresh_scores(
    warehouse: Warehouse,
    ic_config: IcRule = IcRule(),
    signal_config: SignalRule = SignalRule(),
) -> None:
    """Upsert ICs and scores, plus signals if that table exists. Factors must be refreshed first."""
    warehouse.ics.check_rule(ic_config)
    warehouse.signals.check_rule(signal_config)

    def merge_batch(batch: DataFrame) -> None:
        reweighted_keys = _merge_ics(warehouse, batch, ic_config)
        dates = _merge_scores(warehouse, reweighted_keys)
        warehouse.signals.recover()
        if warehouse.signals.folder.exists():
            signals = build_signal_table(
                read_rows_for_dates(warehouse.scores, dates), rule=signal_config
            )
            warehouse.signals.upsert(materialize(signals))

    with scratch_scope():
        warehouse.fund_bars.follow("scores", merge_batch)


def read_rows_for_dates(table: Table, dates: DataFrame) -> DataFrame:
    """Read the rows for the given dates, scanning only the matching partitions."""
    return broadcast_join_on_date(table.read_beside(dates), dates, "left_semi")


def _merge_ics(warehouse: Warehouse, batch: DataFrame, rule: IcRule) -> DataFrame:
    """Replace each fund's ICs starting one row before its earliest new bar, as that row now has a forward return.

    Returns the keys of the recomputed rows, with a ``new_factors`` flag for those whose factors are also new.
    """
    factors_table = warehouse.factors.as_stored()
    factor_names = get_factor_names(factors_table.read())
    history = _read_with_lookback(factors_table, batch, rule.window + rule.lag)
    with_ics = add_rolling_ic(
        with_columns(history, next_date=indicators.later("trade_date")),
        factor_names,
        rule,
    )
    updates = materialize(with_ics.filter("nvl(next_date, trade_date) >= since"))
    warehouse.ics.upsert(
        ic_to_long(updates, factor_names), scope=select_columns(updates, *KEY_COLUMNS)
    )
    return select_columns(updates, *KEY_COLUMNS, new_factors="trade_date >= since")


def _merge_scores(warehouse: Warehouse, reweighted_keys: DataFrame) -> DataFrame:
    """Upsert the scores of the reweighted rows and return the affected dates.

    A single new factor value shifts all z-scores for its date, so every fund is rescored on such dates.
    """
    dates = collect_to_local_df(
        aggregate(reweighted_keys, ["trade_date"], whole_date="max(new_factors)")
    )
    factors = read_rows_for_dates(warehouse.factors.as_stored(), dates)
    ics = read_rows_for_dates(warehouse.ics, dates)
    scores = broadcast_join_on_date(score_table(factors, ics), dates).join(
        reweighted_keys, list(KEY_COLUMNS), "left"
    )
    warehouse.scores.upsert(
        materialize(scores.filter("whole_date OR new_factors IS NOT NULL"))
    )
    return dates


def _read_with_lookback(
    table: Table, batch: DataFrame, n_rows: int, counted: str = "true"
) -> DataFrame:
    """Read each fund's rows from its earliest date in ``batch`` (``since``), plus a lookback of ``n_rows``.

    For most funds the lookback spans a few weeks and is covered by recent partitions. Older rows are shuffled
    only for funds with too little recent history, such as new or long-suspended ones. If there are few
    of these, predicate pushdown limits the scan to the Parquet pages that may contain their codes.
    """
    horizon_expr = f"greatest(min(trade_date) - {2 * n_rows + 14}, {day(dt.date.min)})"
    fund_bounds = materialize(
        aggregate(
            parse_panel(batch),
            ["ts_code"],
            since="min(trade_date)",
            horizon=horizon_expr,
        )
    )
    min_horizon, max_horizon = fund_bounds.selectExpr(
        "min(horizon)", "max(horizon)"
    ).first()
    history = (
        parse_panel(table.read(since=min_horizon))
        .join(fund_bounds, "ts_code")
        .filter("trade_date >= horizon")
    )

    lookback_count_expr = (
        f"count(DISTINCT IF(trade_date < since AND {counted}, trade_date, NULL))"
    )
    incomplete_funds = materialize(
        aggregate(history, fund_bounds.columns, n=lookback_count_expr)
        .filter(f"n < {n_rows}")
        .drop("n")
    )
    if codes := [row.ts_code for row in incomplete_funds.take(_CODES_IN_FILTER + 1)]:
        older_rows = table.read(before=max_horizon)
        if len(codes) <= _CODES_IN_FILTER:
            older_rows = older_rows.filter(older_rows.ts_code.isin(codes))
        history = history.unionByName(
            parse_panel(older_rows)
            .join(incomplete_funds, "ts_code")
            .filter("trade_date < horizon")
        )
    return clean_panel(history.drop("horizon"))
