"""Apply a vectorized kernel to one column in batches, without a shuffle."""

import pickle
from collections.abc import Callable, Sequence
from functools import partial

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factorloom.llm.carried import PassthroughColumns
from factorloom.llm.kernels.ragged import Kernel, add_columns
from factorloom.sources.schemas import Schema, to_ddl

ID_ONLY = ("doc_id",)
TEXT_EXPR = "string(text)"

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_column(
    df: DataFrame,
    kernel: Kernel,
    result_schema: Schema,
    keep: Sequence[str] = ID_ONLY,
    column: str = TEXT_EXPR,
) -> DataFrame:
    """Apply ``kernel`` to ``column``, returning the ``keep`` and ``result_schema`` columns for each input row."""
    passthrough = PassthroughColumns(keep, result_schema)
    input_df = passthrough.hide(df, _input=column)
    schema = StructType(
        [
            *input_df.schema.fields[:-1],
            *StructType.fromDDL(to_ddl(result_schema)).fields,
        ]
    )
    mapper = partial(
        add_columns,
        kernel=kernel,
        carried=passthrough.aliases,
        added=list(result_schema),
    )
    return passthrough.restore(map_batches(input_df, mapper, schema))


def map_batches(df: DataFrame, mapper: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` on large rows, lowering the session's batch byte limit unless it is already set.

    Several copies of each batch exist between the JVM and Python, all of them off-heap.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        conf.set(_MAX_BATCH_BYTES_KEY, "8m")
    return df.mapInArrow(mapper, schema)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a kernel's model along with its code. The caller must bound the model's size."""
    return spark.sparkContext.broadcast(_PortableModel(model))


class _PortableModel:
    """Wrapper that unpickles as the model, without copying its arrays, even on workers that lack this library."""

    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self):
        buffers: list[pickle.PickleBuffer] = []
        payload = cloudpickle.dumps(self._model, buffer_callback=buffers.append)
        return partial(pickle.loads, buffers=buffers), (payload,)
