"""Run a corpus pipeline, checkpointing each stage so that an interrupted run loses at most one stage."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.sql import aggregate, select_columns, text
from factorloom.operators.panel import union_batches
from factorloom.sources.folders import Folder
from factorloom.sources.parquet import read_table, append_to_table
from factorloom.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

# A stage name and a transform that takes the session, the current documents and the input path.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_DOCUMENTS_FILE = "documents.parquet"
_LABELS_FILE = "labels.parquet"
_ORIGIN_PREFIX = "_origin_"


def build_stages(
    input_dir: Folder, output_dir: Folder, stages: Sequence[Stage]
) -> DataFrame:
    """Write each stage's result as Parquet under its name in ``output_dir``, and return the last one.

    Each result is committed by a rename once fully written, so a rerun resumes at the first incomplete
    stage. Nothing is overwritten: an output directory created with different documents, labels or stage
    names is rejected. Empty results are written too.
    """
    _claim_output_dir(output_dir, input_dir, [name for name, _ in stages])
    docs = read_table(input_dir / _DOCUMENTS_FILE)
    for name, transform in stages:
        if (output_dir / name).exists():
            log.info("stage %s was finished before", name)
        else:
            staging_dir = output_dir.create_own("_attempt")
            try:
                with scratch_scope():
                    append_to_table(
                        transform(input_dir.spark, docs, input_dir.path),
                        staging_dir / name,
                    )
                staging_dir.move_entries([name], output_dir)
            finally:
                staging_dir.remove()
        docs = read_table(output_dir / name)
    return docs


def count_documents_by_stage(
    input_dir: Folder,
    output_dir: Folder,
    stages: Sequence[Stage],
    by: Sequence[str] = ("source",),
) -> DataFrame:
    """Count the input ``documents`` and those remaining after each built stage, per ``by`` group (including NULL)."""
    tables = {"documents": input_dir / _DOCUMENTS_FILE} | {
        name: output_dir / name for name, _ in stages
    }
    tagged_docs = union_batches(
        *(
            select_columns(read_table(table), *by, _stage=text(name))
            for name, table in tables.items()
        )
    )
    return aggregate(
        tagged_docs, by, **{name: f"count_if(_stage = {text(name)})" for name in tables}
    )


def _claim_output_dir(
    output_dir: Folder, input_dir: Folder, stage_names: Sequence[str]
) -> None:
    signatures = [
        table.signature()
        for table in (input_dir / _DOCUMENTS_FILE, input_dir / _LABELS_FILE)
        if table.exists()
    ]
    marker_name = (
        _ORIGIN_PREFIX
        + hashlib.sha256(
            repr((input_dir.path, signatures, stage_names)).encode()
        ).hexdigest()[:16]
    )
    if (existing_names := output_dir.names()) and marker_name not in existing_names:
        raise FileExistsError(
            f"{output_dir.path} holds something other than a run of these stages on {input_dir.path}"
        )
    output_dir.touch(marker_name)
