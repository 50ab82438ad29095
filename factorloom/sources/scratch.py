"""Materialize intermediate results so that they are computed once and survive executor loss."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.sources.folders import Folder, OwnFolder
from factorloom.sources.parquet import append_to_table
from factorloom.sources.schemas import Schema, to_ddl

# Writes a DataFrame and returns one backed by the written data.
Materializer = Callable[[DataFrame], DataFrame]

_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> Folder:
    """The folder named in ``spark.checkpoint.dir``, or else one in Spark's own warehouse."""
    if (
        path := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return Folder(spark, path)
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Folder(spark, warehouse_dir) / "factorloom-scratch"


def scratch_folder(spark: SparkSession, prefix: str = "scratch") -> OwnFolder:
    """Create a shared temporary folder, deleted when the enclosing ``scratch_scope`` ends or else at exit."""
    folder = get_scratch_root(spark).create_own(prefix)
    folder.remove_at_exit()
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    return folder


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a ``scratch_folder`` and read it back, truncating its lineage.

    Uses Parquet rather than ``checkpoint()`` so that later reads benefit from column pruning and
    Spark has accurate size statistics for join planning.
    """
    return _materialize_to_parquet(
        rows, scratch_folder(rows.sparkSession), partition_by
    )


def materialize_and_aggregate(
    rows: DataFrame, materializer: Materializer, /, **aggregates: str
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized DataFrame and one row of aggregates, observed during the write to save a pass.

    ``materializer`` must not shuffle: Spark counts a retried task exactly once only in a job's final stage.
    """
    observation = Observation()
    agg_exprs = [expr(sql).alias(name) for name, sql in aggregates.items()]
    materialized_df = materializer(rows.observe(observation, *agg_exprs))
    metrics = observation.get
    schema = dict(rows.agg(*agg_exprs).dtypes)
    return materialized_df, create_local_df(
        rows.sparkSession, [[metrics[name] for name in schema]], schema
    )


class IterationCheckpointer:
    """Checkpoints the latest result of an iterative algorithm, deleting the previous checkpoint.

    Checkpoints belong to the scratch scope in which this object was created, so each iteration may open its own.
    """

    def __init__(self) -> None:
        self._scope = copy_context()
        self._latest: OwnFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._latest = self._latest, self._scope.run(
            scratch_folder, rows.sparkSession
        )
        materialized_df = _materialize_to_parquet(rows, self._latest)
        if previous_folder:
            previous_folder.remove()
        return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized inside the block on exit, so that it doesn't accumulate in long-running jobs."""
    folders: list[OwnFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def collect_to_local_df(rows: DataFrame) -> DataFrame:
    """Collect a result of bounded size, such as one row per date, and return it as a local relation."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from Python records without starting Python workers."""
    struct_type = StructType.fromDDL(to_ddl(schema))
    record_dicts = [dict(zip(schema, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(struct_type)), struct_type
    )


def _materialize_to_parquet(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    append_to_table(rows, folder, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
