"""Tile the pairwise comparisons within a group so that task size is bounded regardless of group size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.functions.sql import with_columns

TILE_COLUMNS = ("tile_row", "tile_column")


def replicate_to_tiles(df: DataFrame, slice_expr: str, n_partners: str) -> DataFrame:
    """Replicate each row to the tiles that pair its ``slice`` with each of the first ``n_partners`` slices.

    Each pair of slices maps to at most one tile, so no pair of rows is compared twice.
    """
    sliced = with_columns(df.filter(f"{n_partners} > 0"), slice=f"bigint({slice_expr})")
    replicated = with_columns(
        sliced, _partner=f"explode(sequence(0L, bigint({n_partners}) - 1))"
    )
    return with_columns(
        replicated,
        tile_row="least(slice, _partner)",
        tile_column="greatest(slice, _partner)",
    ).drop("_partner")


def apply_per_tile(
    tiles: DataFrame,
    group_col: str,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply an Arrow ``kernel`` to each tile of each group."""
    return tiles.groupBy(group_col, *TILE_COLUMNS).applyInArrow(
        lambda tile: kernel(tile), schema
    )
