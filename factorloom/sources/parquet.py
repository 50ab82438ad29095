"""Directory-level Parquet reads and writes."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from factorloom.functions.sql import select_columns
from factorloom.sources.folders import Folder
from factorloom.sources.schemas import (
    BAR_NUMERIC_COLUMNS,
    INDEX_NUMERIC_COLUMNS,
    Schema,
    cast_to_schema,
    to_ddl,
    create_empty_df,
)


def read_table(
    source: Folder, schema: Schema | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet file or directory. Schema columns missing from a file are read as NULL."""
    reader = source.spark.read
    df = (reader.schema(to_ddl(schema)) if schema else reader).parquet(source.path)
    return select_columns(df, *columns) if columns else df


def read_folders(
    spark: SparkSession, folders: Sequence[Folder], schema: Schema
) -> DataFrame:
    """Read zero or more Parquet directories into a single DataFrame."""
    if not folders:
        return create_empty_df(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(
        *(folder.path for folder in folders)
    )


def overwrite_table(
    rows: DataFrame,
    target: Folder,
    column_types: Schema | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite a table, optionally casting to ``column_types`` first."""
    check_safe_to_overwrite(target)
    typed_df = cast_to_schema(rows, column_types) if column_types else rows
    writer = (
        _writer(typed_df).mode("overwrite").option("partitionOverwriteMode", "static")
    )
    writer.parquet(target.path, partitionBy=list(partition_by) or None)


def append_to_table(
    rows: DataFrame, target: Folder, partition_by: Sequence[str] = ()
) -> None:
    """Append rows to a table as new files."""
    # Use a random attempt ID. Writes to the same directory share one by default, so this job's commit
    # would also publish the output of completed tasks left behind by a killed write.
    writer = _writer(rows).option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.parquet(target.path, "append", partitionBy=list(partition_by) or None)


def publish(rows: DataFrame, target: Folder) -> DataFrame:
    """Overwrite an unpartitioned table and read it back."""
    overwrite_table(rows, target)
    return target.spark.read.schema(rows.schema).parquet(target.path)


def check_safe_to_overwrite(target: Folder) -> None:
    """Raise ``FileExistsError`` if the directory contains anything other than Spark output."""
    unexpected_entries = [
        name
        for name in target.names()
        if not name.startswith(("part-", "_", ".")) and "=" not in name
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{target.path} is not a table: it holds {', '.join(unexpected_entries[:3])}"
        )


def _writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that disables dictionary encoding for computed doubles, which unlike market quotes don't repeat."""
    quote_columns = {*BAR_NUMERIC_COLUMNS, *INDEX_NUMERIC_COLUMNS}
    computed_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype == "double" and name not in quote_columns
    ]
    return rows.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in computed_columns}
    )
