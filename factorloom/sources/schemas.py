"""Schemas of all inputs and stored tables, as mappings of column name to Spark SQL type."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.sql import select_columns, quoted

Schema = Mapping[str, str]


def double_fields(names: Iterable[str]) -> dict[str, str]:
    """Return a schema in which every given column is a double."""
    return dict.fromkeys(names, "double")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string that Spark's readers accept."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to the declared types."""
    return select_columns(
        df,
        **{
            name: f"CAST({quoted(name)} AS {data_type})"
            for name, data_type in schema.items()
        },
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = {
        name: f"CAST(NULL AS {data_type})" for name, data_type in schema.items()
    }
    return select_columns(spark.range(0), **null_columns).limit(0)


KEY_COLUMNS = ("ts_code", "trade_date")
PANEL = {"ts_code": "string", "trade_date": "date"}

# Numeric columns, in the order the data source delivers them.
BAR_NUMERIC_COLUMNS = (
    "open",
    "high",
    "low",
    "close",
    "pre_close",
    "change",
    "pct_chg",
    "vol",
    "amount",
)
INDEX_NUMERIC_COLUMNS = (
    "open",
    "low",
    "high",
    "close",
    "change",
    "pct_change",
    "vol",
    "amount",
    "pe",
    "pb",
    "float_mv",
    "total_mv",
)

# Factors computed from bars, in the column order of the factor table.
BAR_FACTORS = (
    "volatility_ratio",
    "deviation_5d",
    "prev_return",
    "momentum_7d",
    "volume_momentum_7d",
    "momentum_21d",
    "volatility_21d",
    "bias_10d",
)

INDUSTRIES = {"line_no": "bigint", "ts_code": "string", "name": "string"}
INDUSTRY_FUNDS = {"sw": "string", "etf_code": "string"}
STOCK_FUND_MAP = {"line_no": "bigint", "con_code": "string", "etf_code": "string"}

_ARRIVAL_FIELDS = {"seq_id": "bigint", "fetched_at": "timestamp"}
_STRING_KEY_FIELDS = {"ts_code": "string", "trade_date": "string"}
INDEX_FEED = {
    **_ARRIVAL_FIELDS,
    **_STRING_KEY_FIELDS,
    "name": "string",
    **double_fields(INDEX_NUMERIC_COLUMNS),
}
FUND_FEED = {
    **_ARRIVAL_FIELDS,
    "request_code": "string",
    **_STRING_KEY_FIELDS,
    **double_fields(BAR_NUMERIC_COLUMNS),
}
STOCK_FEED = {
    **_ARRIVAL_FIELDS,
    **_STRING_KEY_FIELDS,
    **double_fields(BAR_NUMERIC_COLUMNS),
}
MEMBER_FEED = {
    "seq_id": "bigint",
    "index_code": "string",
    "con_code": "string",
    "con_name": "string",
    "in_date": "string",
    "out_date": "string",
}
INDEX_CSV_FILES = {"file_id": "bigint", "file_name": "string", "content": "string"}

INDEX_BARS = {**PANEL, "name": "string", **double_fields(INDEX_NUMERIC_COLUMNS)}
FUND_BARS = {**_STRING_KEY_FIELDS, **double_fields(BAR_NUMERIC_COLUMNS)}
ADJUSTED_BARS = {**PANEL, **double_fields([*BAR_NUMERIC_COLUMNS, "adj_factor"])}
STOCK_BARS = {**PANEL, **double_fields(BAR_NUMERIC_COLUMNS), "etf_code": "string"}

FACTORS = {**PANEL, **double_fields(BAR_FACTORS)}
ICS = {**PANEL, "factor": "string", "ts_ic": "double"}
SCORES = {**PANEL, "etf_score": "double"}
SIGNALS = {
    **SCORES,
    "robust_z": "double",
    "score_rank": "double",
    "signal": "int",
    "robust_z_skip": "double",
    "signal_skip": "int",
}
LONG_SIGNALS = {
    **SCORES,
    "robust_z": "double",
    "score_rank": "double",
    "n_funds": "bigint",
}
LOSS_RATIOS = {
    "etf_code": "string",
    "trade_date": "date",
    "n_stocks": "bigint",
    "n_losses": "bigint",
    "loss_ratio": "double",
}
LOAD_WATERMARKS = {
    "ts_code": "string",
    "latest_date": "date",
    "seq_id": "bigint",
    "close": "double",
    "fetched_at": "timestamp",
}
ARRIVALS = {**_ARRIVAL_FIELDS, "trade_date": "date"}
HOURLY_ARRIVALS = {
    "hour_start": "timestamp",
    "n_rows": "bigint",
    "n_bad_date": "bigint",
    "n_late": "bigint",
    "max_delay_days": "int",
}
