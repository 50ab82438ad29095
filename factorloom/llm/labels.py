"""Manually annotated quality labels for a subset of the documents."""

from pyspark.sql import DataFrame

from factorloom.functions.sql import aggregate
from factorloom.operators.joins import GroupStats


def resolve_quality_labels(labels: DataFrame) -> GroupStats:
    """Return an ``is_good`` flag per labelled ``doc_id``: true if ``quality`` is 1, false if it is 0.

    Labels are deduplicated. Rows containing NULLs and documents with conflicting labels
    are dropped.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    resolved_labels = aggregate(
        valid_labels,
        ["doc_id"],
        is_good="IF(min(quality) = max(quality), min(quality) = 1, NULL)",
    )
    return GroupStats(resolved_labels.filter("is_good IS NOT NULL"), ["doc_id"])
