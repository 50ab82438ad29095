"""Command-line interface. Each command runs one job against an input folder and a warehouse."""

import argparse
import datetime as dt
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from factorloom.operators.panel import clean_panel, parse_panel, get_distinct_codes
from factorloom.plans import (
    checks,
    database_sync,
    factor_model,
    files,
    loads,
    refresh,
    reports,
)
from factorloom.queries.catalog import QUERIES
from factorloom.session import get_or_create_local_session, get_or_create_session
from factorloom.settings import IcRule, SignalRule, TradingRule
from factorloom.sources.database import JDBC_URL_SETTING, Database
from factorloom.sources.folders import Folder
from factorloom.sources.market import Market
from factorloom.sources.parquet import overwrite_table
from factorloom.sources.tables import Period
from factorloom.sources.text_lines import read_folder_lines
from factorloom.sources.warehouse import Warehouse
from factorloom.streaming import bars, monitors, signals


def import_bars(market: Market, warehouse: Warehouse, options: Namespace) -> None:
    """Initialize the warehouse from the fund and stock bars stored in the input folder."""
    warehouse.fund_bars.replace(market.read("fund_bars"))
    warehouse.stock_bars.replace(market.read("stock_bars"))


def import_csv(market: Market, warehouse: Warehouse, options: Namespace) -> None:
    """Validate the index files in the input folder's index_csv folder and quarantine invalid lines."""
    files.import_index_csv(
        read_folder_lines(Folder(market.spark, market.path) / "index_csv"), warehouse
    )


def full_load(market: Market, warehouse: Warehouse, options: Namespace) -> None:
    """Replace the index and fund bars with three years of landed bars."""
    index_codes = get_distinct_codes(market.read("industries"), "ts_code")
    fund_codes = get_distinct_codes(market.read("industry_funds"), "etf_code")
    loads.run_full_load(
        warehouse.index_bars, market.read("index_feed"), index_codes, options.as_of
    )
    loads.run_full_load(
        warehouse.fund_bars, market.read("fund_feed"), fund_codes, options.as_of
    )


def build(market: Market, warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the loss ratios, factors, ICs, scores and signals from the warehouse's bars."""
    warehouse.fund_bars.recover()
    warehouse.stock_bars.recover()
    stock_bars = warehouse.stock_bars.read()
    factor_model.bars_to_signals(
        warehouse.fund_bars.folder, warehouse, *_build_model_rules(options)
    )
    factor_model.build_loss_ratios(warehouse, stock_bars)
    factor_model.build_factors_with_loss(
        warehouse, warehouse.fund_bars.read(), stock_bars
    )


def adjust(market: Market, warehouse: Warehouse, options: Namespace) -> None:
    """Write the warehouse's fund bars adjusted for splits and dividends."""
    warehouse.fund_bars.recover()
    factor_model.build_adjusted_bars(warehouse, warehouse.fund_bars.read())


def nightly(market: Market, warehouse: Warehouse, options: Namespace) -> None:
    """Append the new index, fund and stock bars, and incrementally update the derived tables."""
    as_of = options.as_of
    index_codes = get_distinct_codes(market.read("industries"), "ts_code")
    loads.update_bars(
        warehouse.index_bars, market.read("index_feed"), index_codes, as_of
    )
    refresh.run_nightly_stock_job(
        warehouse, market.read("stock_feed"), market.read("stock_fund_map"), as_of
    )
    refresh.run_nightly_fund_job(
        warehouse,
        market.read("fund_feed"),
        market.read("industry_funds"),
        as_of,
        *_build_model_rules(options),
    )
    for table in (warehouse.index_bars, warehouse.stock_bars, warehouse.fund_bars):
        table.expire()


def repair(market: Market, warehouse: Warehouse, options: Namespace) -> None:
    """Quarantine invalid stock bars, merge late and corrected ones, and update the loss ratios."""
    feed = market.read("stock_feed")
    mapping = market.read("stock_fund_map")
    checks.check_stock_feed(feed, mapping, warehouse)
    loads.merge_stock_corrections(warehouse.stock_bars, feed, mapping)
    refresh.refresh_loss_ratios(warehouse)
    warehouse.stock_bars.expire()


def export(market: Market, warehouse: Warehouse, options: Namespace) -> None:
    """Export the fund bars, ICs, scores, signals and industry members as CSV."""
    files.export_fund_bars(warehouse.fund_bars.read(), warehouse.export("fund_bars"))
    for table in (warehouse.ics, warehouse.scores, warehouse.signals):
        factor_model.export_table(warehouse, table)
    members = market.read("member_feed")
    industries = market.read("industries")
    files.export_industry_members(
        members, industries, warehouse.export("industry_members")
    )


def backtest(market: Market, warehouse: Warehouse, options: Namespace) -> None:
    """Run a backtest on CSV files of prices and scores, by default the warehouse's exports."""
    config = TradingRule(options.picks, options.cash, options.fee)
    reports.build_backtest_report(
        *_resolve_csv_inputs(warehouse, options),
        warehouse.report("backtest_curves"),
        config,
    ).show()


def profile(market: Market, warehouse: Warehouse, options: Namespace) -> None:
    """Write the distribution report for a CSV file of scores, by default the exported signals."""
    (_, scores), target = _resolve_csv_inputs(warehouse, options), warehouse.report(
        "score_distribution"
    )
    reports.build_score_distribution_report(scores, target, options.as_of).show(
        vertical=True
    )


def sync_database(market: Market, warehouse: Warehouse, options: Namespace) -> None:
    """Copy bars and scores to the database configured in spark.factorloom.jdbc.url."""
    database = Database(market.spark, market.spark.conf.get(JDBC_URL_SETTING))
    fund_bars = clean_panel(warehouse.fund_bars.read())
    stock_bars = parse_panel(warehouse.stock_bars.read())
    database_sync.sync_tables(database, fund_bars, stock_bars, warehouse.scores.read())


def stream(market: Market, warehouse: Warehouse, options: Namespace) -> None:
    """Update bars, loss ratios, factors, long signals and feed monitors as files arrive."""
    mapping = market.read("stock_fund_map")
    trigger_interval = options.every
    active_queries = [
        bars.stream_index_load(
            market.stream("index_feed"),
            market.read("industries"),
            warehouse,
            trigger_interval,
        ),
        bars.stream_loss_ratios(
            market.stream("stock_feed"), mapping, warehouse, trigger_interval
        ),
        bars.stream_fund_factors(
            market.stream("fund_feed"), warehouse, trigger_interval
        ),
        signals.stream_signals(
            market.stream("outside_scores"),
            warehouse,
            _build_model_rules(options)[1],
            trigger_interval,
        ),
        monitors.stream_load_marks(
            market.stream("stock_feed"), warehouse, trigger_interval
        ),
        monitors.stream_arrival_monitor(
            market.stream("index_feed"), warehouse, trigger_interval
        ),
    ]
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


JOBS = (
    import_bars,
    import_csv,
    full_load,
    build,
    adjust,
    nightly,
    repair,
    export,
    backtest,
    profile,
    sync_database,
    stream,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("factorloom").setLevel(logging.INFO)
    spark = spark or (
        get_or_create_local_session() if options.local else get_or_create_session()
    )
    if options.command != "query":
        warehouse = Warehouse(
            Folder(spark, options.warehouse), Period[options.period.upper()]
        )
        options.job(Market(spark, options.inputs), warehouse, options)
    elif options.output:
        overwrite_table(
            QUERIES[options.name](spark, options.inputs), Folder(spark, options.output)
        )
    else:
        QUERIES[options.name](spark, options.inputs).show()


def _resolve_csv_inputs(warehouse: Warehouse, options: Namespace) -> list[Folder]:
    path_overrides = {"fund_bars": options.prices, "signals": options.scores}
    return [
        Folder(warehouse.root.spark, path) if path else warehouse.export(name)
        for name, path in path_overrides.items()
    ]


def _build_model_rules(options: Namespace) -> tuple[IcRule, SignalRule]:
    signal_config = SignalRule(*options.clip, options.min_z, options.min_rank)
    return IcRule(window=options.ic_window, lag=options.ic_lag), signal_config


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="factorloom", description="Multi-factor fund research on Spark."
    )
    parser.add_argument(
        "--local", action="store_true", help="run on this machine instead of a cluster"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        _add_job_options(job_parser)

    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = subparsers.add_parser("query", help="Run a ready-made query.")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the names that list shows"
    )
    query_parser.add_argument("inputs", help="the input folder")
    query_parser.add_argument(
        "--output",
        help="write the result to this folder instead of showing its first rows",
    )
    return parser


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    default_clip = (SignalRule.lower_quantile, SignalRule.upper_quantile)
    add("inputs", help="the input folder")
    add("warehouse", help="the folder of the stored tables")
    add(
        "--as-of",
        type=dt.date.fromisoformat,
        default=dt.date.today(),
        help="the run date",
    )
    add(
        "--period",
        choices=("day", "month"),
        default="day",
        help="the span of a table partition",
    )
    add(
        "--prices",
        help="a CSV file or folder of closes to backtest instead of the export",
    )
    add(
        "--scores",
        help="a CSV file or folder of scores to backtest or profile instead of the export",
    )
    add("--every", help="keep streams running at this interval, such as '5 minutes'")
    add(
        "--ic-window",
        type=int,
        default=IcRule.window,
        help="the rows that an IC looks back",
    )
    add(
        "--ic-lag",
        type=int,
        default=IcRule.lag,
        help="1 removes the look-ahead from the scores",
    )
    add(
        "--clip",
        type=float,
        nargs=2,
        default=default_clip,
        help="the quantiles that scores are clipped to",
    )
    add(
        "--min-z",
        type=float,
        default=SignalRule.min_z,
        help="the robust z-score that a signal needs",
    )
    add(
        "--min-rank",
        type=float,
        default=SignalRule.min_rank,
        help="the rank that a signal needs",
    )
    add(
        "--picks",
        type=int,
        default=TradingRule.picks,
        help="the funds to hold on each date",
    )
    add(
        "--cash",
        type=float,
        default=TradingRule.cash,
        help="the starting cash of each account",
    )
    add(
        "--fee",
        type=float,
        default=TradingRule.fee,
        help="the fee per trade, as a fraction",
    )
