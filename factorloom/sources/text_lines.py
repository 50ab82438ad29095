"""Read text files as numbered lines, so that a malformed line can be reported by file and line number.

Both readers return ``file_id``, ``file_name``, ``line_no`` (1-based) and ``line`` (without the line terminator).
"""

from pyspark.sql import DataFrame

from factorloom.functions.sql import (
    FRAME_TO_CURRENT_ROW,
    aggregate,
    with_columns,
    over,
    select_columns,
)
from factorloom.sources.folders import Folder
from factorloom.sources.scratch import materialize


def split_contents_into_lines(files_df: DataFrame) -> DataFrame:
    """Explode one row per file into one row per line, repartitioned to avoid skew from large files."""
    lines_df = files_df.selectExpr(
        "file_id",
        "file_name",
        r"posexplode(split(content, r'\r?\n')) AS (line_no, line)",
    )
    return with_columns(lines_df, line_no="line_no + 1L").repartition(
        "file_id", "line_no"
    )


def read_folder_lines(source: Folder) -> DataFrame:
    """Read the lines of all files in a folder. Large files are split into blocks and read in parallel.

    ``file_id`` is a hash of the path. Row IDs are consecutive within a block; they are materialized
    before use because a retried task may generate different ones.
    """
    block_keys = ["file_id", "_block"]
    lines_df = materialize(
        select_columns(
            source.spark.read.text(source.path, lineSep="\n"),
            file_id="xxhash64(_metadata.file_path)",
            file_name="_metadata.file_name",
            _block="_metadata.file_block_start",
            _id="monotonically_increasing_id()",
            line=r"regexp_replace(value, r'\r\z', '')",
        )
    )
    blocks_df = aggregate(lines_df, block_keys, _size="count(*)", _last_id="max(_id)")
    last_line_no_expr = (
        f"sum(_size) {over(['file_id'], '_block', FRAME_TO_CURRENT_ROW)}"
    )
    offsets_df = select_columns(
        blocks_df, *block_keys, _shift=f"{last_line_no_expr} - _last_id"
    )
    return select_columns(
        lines_df.join(offsets_df, block_keys),
        "file_id",
        "file_name",
        line_no="_id + _shift",
        line="line",
    )
