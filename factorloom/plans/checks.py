"""Validate input data and quarantine invalid rows."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from factorloom.functions.sql import aggregate, with_columns, select_columns, text
from factorloom.operators.panel import (
    find_self_mapped_rows,
    union_batches,
    nullify_non_finite,
)
from factorloom.operators.quality import validate_stock_feed
from factorloom.plans.parallel import run_concurrently
from factorloom.sources.parquet import overwrite_table
from factorloom.sources.schemas import KEY_COLUMNS
from factorloom.sources.scratch import materialize
from factorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def quarantine_invalid_rows(
    parsed_df: DataFrame, raw_df: DataFrame, warehouse: Warehouse, table_name: str
) -> dict[str, int]:
    """Write the 'ok' rows of ``parsed_df``, quarantine the other rows of ``raw_df``, and return counts by ``status``."""
    *_, count_rows = run_concurrently(
        parsed_df.sparkSession,
        lambda: overwrite_table(
            parsed_df.filter("status = 'ok'").drop("status"),
            warehouse.accepted(table_name),
        ),
        lambda: overwrite_table(
            raw_df.filter("status != 'ok'"), warehouse.quarantine(table_name)
        ),
        aggregate(raw_df, ["status"], n="count(*)").collect,
    )
    status_counts = dict(sorted(count_rows))
    log.info("%s: rows per status: %s", table_name, status_counts)
    return status_counts


def check_stock_feed(
    feed_df: DataFrame, mapping_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the feed's valid bars, quarantine the rest unchanged, and return all rows with their status."""
    validated_df = materialize(validate_stock_feed(feed_df, mapping_df))
    parsed_df = nullify_non_finite(with_columns(validated_df, trade_date="bar_date"))
    columns = [*feed_df.columns, "status"]
    quarantine_invalid_rows(
        select_columns(parsed_df, *columns),
        select_columns(validated_df, *columns),
        warehouse,
        "stock_feed",
    )
    return validated_df


def find_self_mapped(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the keys, per ``source_table``, where an instrument is mapped to itself as its fund."""
    match_dfs = []
    for name, df in tables.items():
        matches_df = select_columns(
            find_self_mapped_rows(df),
            source_table=text(name),
            **{k: k for k in KEY_COLUMNS}
        ).distinct()
        if "etf_code" in df.columns:
            log.info("%s: %d rows are their own fund", name, matches_df.count())
        else:
            log.info("%s: has no etf_code column", name)
        match_dfs.append(matches_df)
    return union_batches(*match_dfs)
