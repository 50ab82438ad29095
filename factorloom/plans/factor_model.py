"""Fully rebuild the factor, IC, score and signal tables. Each stage reads the previous stage's output."""

import hashlib
import logging

from pyspark.sql import DataFrame

from factorloom.functions.sql import aggregate, quoted
from factorloom.operators.calendar import Calendar
from factorloom.operators.constituents import loss_ratio
from factorloom.operators.factors import (
    BAR_COLUMNS,
    get_factor_names,
    build_factor_table,
    factors_with_loss,
)
from factorloom.operators.ic import build_ic_table
from factorloom.operators.panel import (
    clean_panel_by_date,
    clean_panel_by_code,
    require_columns,
    sort_panel,
    parse_panel,
)
from factorloom.operators.quality import adjust_bars
from factorloom.operators.scoring import score_table
from factorloom.operators.signals import build_signal_table
from factorloom.plans.parallel import run_concurrently
from factorloom.settings import IcRule, SignalRule
from factorloom.sources.csv import write_csv
from factorloom.sources.folders import Folder
from factorloom.sources.journal import run_resumable_steps
from factorloom.sources.parquet import publish, read_table
from factorloom.sources.scratch import scratch_scope
from factorloom.sources.tables import Table
from factorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PREVIEW_ROWS = 200


def build_adjusted_bars(warehouse: Warehouse, fund_bars: DataFrame) -> None:
    """Overwrite the table of split- and dividend-adjusted bars, which any downstream stage can read."""
    calendar = Calendar.of(parse_panel(fund_bars))
    warehouse.adjusted_fund_bars.replace(
        adjust_bars(clean_panel_by_code(fund_bars), calendar)
    )


def build_factors(warehouse: Warehouse, fund_bars: DataFrame) -> None:
    """Overwrite the factor table."""
    warehouse.factors.replace(build_factor_table(clean_panel_by_code(fund_bars)))


def build_loss_ratios(warehouse: Warehouse, stock_bars: DataFrame) -> None:
    """Overwrite the loss ratio table."""
    warehouse.loss_ratios.replace(loss_ratio(stock_bars))


def build_factors_with_loss(
    warehouse: Warehouse, fund_bars: DataFrame, stock_bars: DataFrame
) -> DataFrame:
    """Overwrite the nine-factor table, then write and return a preview of its first rows."""
    table = warehouse.factors_with_loss
    table.replace(
        factors_with_loss(
            build_factor_table(clean_panel_by_code(fund_bars)), loss_ratio(stock_bars)
        )
    )
    return publish(
        sort_panel(table.read(), PREVIEW_ROWS),
        warehouse.report("factors_with_loss_preview"),
    )


def build_ics(warehouse: Warehouse, rule: IcRule = IcRule()) -> None:
    """Overwrite the IC table, using the factor columns present in the stored factor table."""
    warehouse.ics.replace(build_ic_table(warehouse.factors.as_stored().read(), rule))
    warehouse.ics.note_rule(rule)


def build_scores(warehouse: Warehouse) -> list[str]:
    """Overwrite the score table, and return the factors skipped because they have no values or no ICs."""
    table = warehouse.factors.as_stored()
    factors_df = parse_panel(table.read())
    ics_df = warehouse.ics.read()
    factor_names = set(get_factor_names(factors_df))
    _, all_null_factors, ic_rows = run_concurrently(
        factors_df.sparkSession,
        lambda: warehouse.scores.replace(score_table(factors_df, ics_df)),
        # Scan the full history only for factors that are entirely NULL in the latest partition.
        lambda: _find_all_null_columns(
            factors_df,
            _find_all_null_columns(parse_panel(table.read_newest()), factor_names),
        ),
        ics_df.select("factor").distinct().collect,
    )
    skipped_factors = sorted(
        all_null_factors | (factor_names ^ {row.factor for row in ic_rows})
    )
    for name in skipped_factors:
        log.warning("factor %s is left out of the score: it lacks values or ICs", name)
    return skipped_factors


def build_signals(
    warehouse: Warehouse, scores: DataFrame, rule: SignalRule = SignalRule()
) -> None:
    """Overwrite the signal table, using stored scores or scores from an external model."""
    scores, date_groups = clean_panel_by_date(scores)
    with scratch_scope():
        warehouse.signals.replace(build_signal_table(scores, date_groups, rule))
    warehouse.signals.note_rule(rule)


def export_table(warehouse: Warehouse, table: Table) -> int:
    """Export a stored table as CSV under its own name, and return its row count."""
    df = table.read()
    target = warehouse.export(table.folder.name)
    _, n_rows = run_concurrently(
        df.sparkSession, lambda: write_csv(df, target), df.count
    )
    log.info("%s: exported %d rows to %s", table.folder.name, n_rows, target.path)
    return n_rows


def bars_to_signals(
    source: Folder,
    warehouse: Warehouse,
    ic_config: IcRule = IcRule(),
    signal_config: SignalRule = SignalRule(),
) -> DataFrame:
    """Run all stages on a table of fund bars, then export and return the signals.

    An interrupted job resumes from its first incomplete step, unless the input bars or the
    configuration have changed.
    """
    bars_df = read_table(source)
    require_columns(bars_df, BAR_COLUMNS)
    run_signature = repr((source.path, source.signature(), ic_config, signal_config))
    run_resumable_steps(
        warehouse.progress("bars_to_signals"),
        hashlib.sha256(run_signature.encode()).hexdigest()[:16],
        {
            "factors": lambda: build_factors(warehouse, bars_df),
            "ics": lambda: build_ics(warehouse, ic_config),
            "scores": lambda: build_scores(warehouse),
            "signals": lambda: build_signals(
                warehouse, warehouse.scores.read(), signal_config
            ),
            "export": lambda: export_table(warehouse, warehouse.signals),
        },
    )
    return warehouse.signals.read()


def _find_all_null_columns(df: DataFrame, columns: set[str]) -> set[str]:
    if not columns:
        return set()
    non_null_counts = aggregate(
        df, [], **{name: f"count({quoted(name)})" for name in sorted(columns)}
    ).first()
    return {name for name in columns if not non_null_counts[name]}
