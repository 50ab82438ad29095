"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from functools import partial

from pyspark.sql import DataFrame

from factorloom.functions.sql import aggregate, select_columns
from factorloom.kernels.union_find import contract_edges
from factorloom.operators.joins import skew_join, task_rows
from factorloom.sources.scratch import IterationCheckpointer, materialize, scratch_scope


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``parent``.

    ``input_edges_df`` has two columns of string or numeric node IDs. The smallest node of each
    component has no output row. The iteration count is logarithmic in the longest path length, and
    no iteration increases the edge count. Before each iteration, every task contracts its local
    edges, about ``task_rows`` of them.
    """
    max_task_rows = task_rows(input_edges_df.sparkSession)
    contract_partition = partial(contract_edges, max_edges=max_task_rows)
    checkpointer = IterationCheckpointer()
    pairs_df = input_edges_df.toDF("a", "b").filter("a != b")
    edges_df = checkpointer.store(
        select_columns(pairs_df, node="greatest(a, b)", parent="least(a, b)")
    )
    while edges_df.count() > max_task_rows:
        edges_df = checkpointer.store(
            edges_df.mapInArrow(contract_partition, edges_df.schema).distinct()
        )
        if _is_star_forest(edges_df):
            return edges_df
        with scratch_scope():
            edges_df = checkpointer.store(
                _small_star(materialize(_large_star(edges_df)))
            )
    return checkpointer.store(
        edges_df.coalesce(1).mapInArrow(contract_partition, edges_df.schema)
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and no children of its own."""
    endpoints_df = select_columns(edges_df, "node", up="true").union(
        select_columns(edges_df, "parent", up="false")
    )
    return (
        aggregate(endpoints_df, ["node"], tangled="max(up) AND count(*) > 1")
        .filter("tangled")
        .isEmpty()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbour_df = aggregate(
        edges_df, ["node"], lowest="min(parent)"
    ).withColumnRenamed("node", "parent")
    relinked_df = select_columns(
        skew_join(edges_df, min_neighbour_df, "parent", "left"),
        "node",
        parent="nvl(lowest, parent)",
    )
    return relinked_df.distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbour_df = aggregate(edges_df, ["node"], lowest="min(parent)")
    joined_df = skew_join(edges_df, min_neighbour_df, "node")
    return select_columns(
        joined_df, node="IF(parent = lowest, node, parent)", parent="lowest"
    )
