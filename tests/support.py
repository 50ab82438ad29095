"""Helpers for building small test inputs and comparing tables."""

import datetime as dt
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from factorloom.sources.market import INPUT_SCHEMAS
from factorloom.sources.schemas import PANEL, Schema, double_fields
from factorloom.sources.tables import Table

CUSTOM_FACTOR_COLUMNS = (
    "premium_rate",
    "share_flow",
    "news_tone",
    "bid_spread",
    "fee_rate",
)
CUSTOM_FACTORS_SCHEMA = {
    **PANEL,
    **double_fields([*CUSTOM_FACTOR_COLUMNS, "next_return"]),
}

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the shared tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(offset: int) -> dt.date:
    """Return the date `offset` days after 2024-01-01, for series where only the ordering matters."""
    return dt.date(2024, 1, 1) + dt.timedelta(days=offset)


def make_arrow_table(schema: Schema, records: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in schema order. Omitted fields are NULL."""
    row_dicts = [
        r if isinstance(r, Mapping) else dict(zip(schema, r, strict=False))
        for r in records
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def frame(
    spark: SparkSession, schema: Schema, records: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def write_inputs(
    input_dir: Path, **records_by_table: Iterable[Sequence | Mapping]
) -> str:
    """Write every input table as Parquet and return the directory path. Unspecified tables are empty."""
    input_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        table = make_arrow_table(
            schema or CUSTOM_FACTORS_SCHEMA, records_by_table.get(name, ())
        )
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


def run_sql(input_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{input_dir}/{name}.parquet')"
            )
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with NULLs first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def column(df: DataFrame, name: str, order: str = "trade_date") -> list:
    return [value for _, value in collect_sorted_rows(df, order, name)]


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, tolerance=1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        expected_col = expected_col.cast(actual_col.type)
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has NaN for NULL"
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate the job's process being killed."""


def stop(*_) -> None:
    raise SimulatedCrash


@contextmanager
def stopped(owner: object, step: str, instead: Callable = stop) -> Iterator[None]:
    """Patch function `step` of a module or class with `instead`, and expect the block to raise SimulatedCrash."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, instead)
        yield


def list_data_files(table: Table) -> set[str]:
    return {str(path) for path in Path(table.folder.path).glob("*=*/*.parquet")}


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    fields = [field for field in table.schema if not pa.types.is_nested(field.type)]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
