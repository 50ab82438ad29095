"""Signal, fund selection and backtest queries based on scores from an external model."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.sql import select_columns
from factorloom.operators import backtest, signals
from factorloom.operators.calendar import Calendar
from factorloom.operators.cross_section import filter_top_n, top_n, winsorize
from factorloom.operators.panel import find_common_keys
from factorloom.plans import factor_model, reports
from factorloom.plans.parallel import run_concurrently
from factorloom.queries.inputs import Inputs
from factorloom.settings import TradingRule
from factorloom.sources.csv import write_csv
from factorloom.sources.schemas import KEY_COLUMNS
from factorloom.sources.tables import Period

PICK_COUNTS = (5, 10, 20, 50)
FEES_BP = (0, 1, 10)

_METRIC_COLUMNS = ("n_buys", *backtest.RETURN_METRICS, "sharpe_ratio")


def signal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, export and return the table of robust z-scores, ranks and long signals."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse(Period.MONTH)
    factor_model.build_signals(warehouse, inputs.read("outside_scores"))
    factor_model.export_table(warehouse, warehouse.signals)
    return warehouse.signals.read().drop("robust_z_skip", "signal_skip")


def clipped_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores changed by winsorization before ranking, along with their clipped values."""
    scores_df, dates = Inputs(spark, data_dir).cross_sections("outside_scores")
    clipped_df = dates.apply(
        scores_df, lambda df, groups: winsorize(df, "etf_score", groups=groups)
    )
    return clipped_df.filter("clipped != etf_score")


def long_short_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hedged long and short signals, ignoring missing scores."""
    inputs = Inputs(spark, data_dir)
    return signals.compute_long_short_signals(*inputs.cross_sections("outside_scores"))


def top10_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's daily rank and top-10 flag, by both raw and clipped score."""
    inputs = Inputs(spark, data_dir)
    return signals.flag_top_scores(*inputs.cross_sections("outside_scores"))


def backtest_report(
    spark: SparkSession, data_dir: str, rule: TradingRule = TradingRule()
) -> DataFrame:
    """Report mean return, drawdown and Sharpe ratio for both selection rules, using CSV exports of the inputs."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    prices_dir = warehouse.export("fund_bars")
    signals_dir = warehouse.export("signals")
    run_concurrently(
        spark,
        lambda: write_csv(
            select_columns(inputs.typed("fund_bars"), *KEY_COLUMNS, "close"), prices_dir
        ),
        lambda: write_csv(
            signals.add_clipped_score_rank(*inputs.cross_sections("outside_scores")),
            signals_dir,
        ),
    )
    return reports.build_backtest_report(
        prices_dir, signals_dir, warehouse.report("backtest_curves"), rule
    )


def fund_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's daily position, return and account value when held only while in the top 10."""
    inputs = Inputs(spark, data_dir)
    prices_df = inputs.typed("fund_bars")
    calendar = Calendar.of(
        find_common_keys(prices_df, inputs.typed("outside_scores"), "trade_date")
    )
    picks_df = top_n(inputs.scores(), "etf_score").drop("etf_score")
    curves_df = backtest.simulate_accounts(
        backtest.align_panels(prices_df, picks_df, calendar)
    )
    return select_columns(
        curves_df,
        *KEY_COLUMNS,
        "close",
        "picked",
        "held",
        "bar_return",
        "account_value",
        "cum_return"
    )


def fund_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return, drawdown and Sharpe ratio of each fund's account in the top-10 backtest."""
    return select_columns(
        _build_top_n_backtest(spark, data_dir).performance(),
        "ts_code",
        "n_dates",
        *_METRIC_COLUMNS
    )


def trade_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rebalancing plan as round-trip trades, each with its entry, exit and return."""
    return _build_top_n_backtest(spark, data_dir).trades()


def equal_weight_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily equity curve of an equal-weight portfolio of the top-10 funds held."""
    return _build_top_n_backtest(spark, data_dir).equal_weight_portfolio()


def backtest_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backtest metrics for each combination of top-N size and fee level."""
    return _build_top_n_backtest(spark, data_dir, max(PICK_COUNTS)).sweep(
        PICK_COUNTS, FEES_BP
    )


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance metrics for each fund's account when positions follow its long signal."""
    inputs = Inputs(spark, data_dir)
    picks_df = signals.build_signal_table(
        *inputs.cross_sections("outside_scores")
    ).filter("signal = 1")
    summarizer = backtest.BacktestSummarizer(
        inputs.typed("fund_bars"), inputs.typed("outside_scores"), picks_df
    )
    return select_columns(
        summarizer.performance(), "ts_code", "n_dates_held", *_METRIC_COLUMNS
    )


def _build_top_n_backtest(
    spark: SparkSession, data_dir: str, n: int = TradingRule.picks
) -> backtest.BacktestSummarizer:
    inputs = Inputs(spark, data_dir)
    picks_df = filter_top_n(inputs.scores(), "etf_score", n)
    return backtest.BacktestSummarizer(
        inputs.typed("fund_bars"), inputs.typed("outside_scores"), picks_df
    )
