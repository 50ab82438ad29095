"""Data quality checks for the raw feeds and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.sql import select_columns, text
from factorloom.operators import distribution, quality
from factorloom.operators.calendar import Calendar
from factorloom.operators.panel import drop_missing, union_batches
from factorloom.plans import checks, factor_model
from factorloom.queries.inputs import Inputs
from factorloom.queries.loading import unified_feed_bars
from factorloom.sources.parquet import read_table
from factorloom.sources.schemas import BAR_NUMERIC_COLUMNS, KEY_COLUMNS
from factorloom.sources.tables import Period


def stock_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each bar in the stock feed and return its status: ``ok`` or the rejection reason."""
    inputs = Inputs(spark, data_dir)
    feed = inputs.read("stock_feed")
    mapping = inputs.read("stock_fund_map")
    validation_results = checks.check_stock_feed(feed, mapping, inputs.new_warehouse())
    return validation_results.selectExpr(
        "seq_id", "ts_code", "bar_date AS trade_date", "status", "n_missing"
    )


def self_mapped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock bars and factor rows whose instrument code equals their fund code."""
    inputs = Inputs(spark, data_dir)
    tables = {
        name: read_table(inputs.location(name))
        for name in ("stock_bars", "custom_factors")
    }
    return checks.find_self_mapped(tables)


def fund_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fund code is listed, priced and scored, and how many dates have both a bar and a score."""
    tables = map(
        Inputs(spark, data_dir).read, ("industry_funds", "fund_bars", "outside_scores")
    )
    return quality.compute_fund_code_coverage(*tables)


def missing_bar_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per numeric column of the stored fund and stock bars. These cause null factors."""
    inputs = Inputs(spark, data_dir)
    tables = {
        "fund_bars": inputs.panel("fund_bars"),
        "stock_bars": inputs.typed("stock_bars"),
    }
    profiles = [
        distribution.profile_missing_values(bars, BAR_NUMERIC_COLUMNS).selectExpr(
            f"{text(name)} AS source_table", "*"
        )
        for name, bars in tables.items()
    ]
    return union_batches(*profiles)


def stock_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each stock's history, which make row-based windows span longer periods."""
    bars = Inputs(spark, data_dir).typed("stock_bars")
    return quality.find_bar_gaps(bars, Calendar.of(bars))


def fund_price_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price discontinuities from splits, dividends and missing bars, which distort close-to-close factors."""
    inputs = Inputs(spark, data_dir)
    return quality.find_price_breaks(
        inputs.series("fund_bars"), Calendar.of(inputs.typed("fund_bars"))
    )


def adjusted_fund_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the stored fund bars for splits and dividends, which factors would otherwise treat as losses."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse(Period.MONTH)
    factor_model.build_adjusted_bars(warehouse, inputs.read("fund_bars"))
    return warehouse.adjusted_fund_bars.read()


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct instruments and bars per feed and month."""
    return quality.estimate_feed_coverage(unified_feed_bars(spark, data_dir))


def approx_return_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate IQR fences and outlier counts for the daily returns of each fund's constituents."""
    bars = drop_missing(
        select_columns(
            Inputs(spark, data_dir).read("stock_bars"),
            *KEY_COLUMNS,
            "etf_code",
            "pct_chg",
        )
    )
    fences = distribution.compute_iqr_fences(
        bars, "pct_chg", ["etf_code"], accuracy=2_000
    )
    box_stats = distribution.compute_box_summary(
        bars, "pct_chg", fences
    ).withColumnRenamed("n_valid", "n_bars")
    return select_columns(
        box_stats,
        "etf_code",
        "n_bars",
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
        "n_outliers",
    )
