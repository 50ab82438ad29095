"""Queries for factors, information coefficients (ICs) and composite scores."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions import indicators
from factorloom.functions.numbers import relative_change
from factorloom.functions.sql import select_columns
from factorloom.operators import factors, ic, scoring
from factorloom.operators.constituents import loss_ratio
from factorloom.operators.panel import parse_panel
from factorloom.plans import factor_model, refresh
from factorloom.plans.parallel import run_concurrently
from factorloom.queries.inputs import AS_OF, Inputs
from factorloom.settings import IcRule
from factorloom.sources.schemas import BAR_FACTORS, KEY_COLUMNS
from factorloom.sources.tables import LoadResult, Period
from factorloom.sources.warehouse import Warehouse


def factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of eight momentum, deviation and volatility factors."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse(Period.MONTH)
    factor_model.build_factors(warehouse, inputs.read("fund_bars"))
    return warehouse.factors.read()


def fund_trend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intermediate indicators for the factors and label, to trace unexpected values to their bars."""
    return select_columns(
        Inputs(spark, data_dir).series("fund_bars"),
        *KEY_COLUMNS,
        "close",
        daily_return=indicators.daily_return(),
        average_5d=indicators.moving_average(5),
        average_10d=indicators.moving_average(10),
        next_return=relative_change(indicators.later("close"), "close"),
    )


def factors_with_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the factor table with the constituents' loss ratio as a ninth factor."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse(Period.MONTH)
    factor_model.build_factors_with_loss(
        warehouse, inputs.read("fund_bars"), inputs.read("stock_bars")
    )
    return warehouse.factors_with_loss.read()


def ic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, export and return the table of each factor's rolling correlation with the next return."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse(Period.MONTH)
    factor_model.build_factors(warehouse, inputs.read("fund_bars"))
    factor_model.build_ics(warehouse)
    factor_model.export_table(warehouse, warehouse.ics)
    return warehouse.ics.read()


def ic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the composite score weights in wide format: one row per bar and one IC column per factor."""
    wide_df = ic.add_rolling_ic(Inputs(spark, data_dir).factors())
    return select_columns(wide_df, *KEY_COLUMNS, *map(ic.ic_column, BAR_FACTORS))


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, export and return the daily scores computed from the stored factors and ICs."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse(Period.MONTH)
    _run_scoring_pipeline(warehouse, inputs.read("fund_bars"))
    factor_model.export_table(warehouse, warehouse.scores)
    return warehouse.scores.read()


def bars_to_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the factor model end to end on the stored fund bars and return the daily signals."""
    inputs = Inputs(spark, data_dir)
    return factor_model.bars_to_signals(
        inputs.location("fund_bars"), inputs.new_warehouse(Period.MONTH)
    )


def nightly_score_refresh(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the full score table after the nightly incremental load; ``is_new`` flags rows for new fund bars."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    bars = inputs.read("fund_bars")
    run_concurrently(
        spark,
        lambda: warehouse.fund_bars.replace(bars),
        lambda: _run_scoring_pipeline(warehouse, bars),
    )
    load_result = refresh.run_nightly_fund_job(
        warehouse, inputs.read("fund_feed"), inputs.read("industry_funds"), as_of
    )
    return _flag_new_rows(warehouse.scores.read(), load_result)


def nightly_signal_refresh(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the full signal table after the nightly incremental load; ``is_new`` flags rows for new fund bars."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    bars = inputs.read("fund_bars")
    run_concurrently(
        spark,
        lambda: warehouse.fund_bars.replace(bars),
        lambda: _run_scoring_pipeline(warehouse, bars),
    )
    factor_model.build_signals(warehouse, warehouse.scores.read())
    load_result = refresh.run_nightly_signal_job(
        warehouse, inputs.read("fund_feed"), inputs.read("industry_funds"), as_of
    )
    return _flag_new_rows(warehouse.signals.read(), load_result)


def custom_factor_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling ICs of the custom factors against the label column supplied in their table."""
    return ic.build_ic_table_with_pair_counts(
        Inputs(spark, data_dir).series("custom_factors")
    )


def extended_factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores from the bar factors, the loss ratio and the custom factors combined."""
    inputs = Inputs(spark, data_dir)
    bars = inputs.panel("fund_bars")
    loss_ratios = loss_ratio(inputs.read("stock_bars"))
    # All three panels are already partitioned by code and date, so these joins need no shuffle.
    joined = factors.add_factors(
        factors.factors_with_loss(bars, loss_ratios), inputs.panel("custom_factors")
    )
    extended_factors = factors.build_factor_table(
        joined, keep=[c for c in joined.columns if c not in bars.columns]
    )
    return select_columns(
        scoring.score_factors(extended_factors), *KEY_COLUMNS, "n_terms", "etf_score"
    )


def lagged_ic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores without look-ahead bias by weighting each day's factors by the previous bar's ICs."""
    scores = scoring.score_factors(
        Inputs(spark, data_dir).factors(), rule=IcRule(lag=1)
    )
    return select_columns(scores, *KEY_COLUMNS, "n_terms", "etf_score")


def score_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's contribution to each score."""
    return scoring.compute_score_attribution(Inputs(spark, data_dir).factors())


def _flag_new_rows(df: DataFrame, load_result: LoadResult) -> DataFrame:
    new_keys = select_columns(
        parse_panel(load_result.rows), *KEY_COLUMNS, is_new="true"
    )
    return df.join(new_keys, list(KEY_COLUMNS), "left").fillna(False, ["is_new"])


def _run_scoring_pipeline(warehouse: Warehouse, fund_bars: DataFrame) -> None:
    factor_model.build_factors(warehouse, fund_bars)
    factor_model.build_ics(warehouse)
    factor_model.build_scores(warehouse)
