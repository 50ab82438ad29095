"""Resolve "server not modified" revisit records in a web archive to their original responses.

When a server answers a crawler with 304, the WARC file gets a revisit record with no payload. If the
cache validators match, the page at that time is the latest prior full response for the same URL, with
its headers updated from the 304 response.
"""

from pyspark.sql import DataFrame

from factorloom.functions.sql import (
    FRAME_BEFORE_CURRENT_ROW,
    aggregate,
    with_columns,
    with_column_once,
    over,
    select_columns,
)
from factorloom.llm.http_headers import merge_headers, validators_match
from factorloom.llm.urls import with_canonical_url
from factorloom.operators.joins import skew_join
from factorloom.sources.schemas import cast_to_schema
from factorloom.sources.scratch import materialize

# WARC-Record-ID, -Type, -Target-URI, -Date, -Profile and -Truncated, and the HTTP message.
RECORD_SCHEMA = {
    "record_id": "string",
    "record_type": "string",
    "target_uri": "string",
    "captured_at": "timestamp",
    "profile": "string",
    "truncated": "string",
    "http_status": "int",
    "http_headers": "string",
    "payload": "binary",
}

_IS_FULL_RESPONSE = (
    "record_type = 'response' AND http_status = 200 AND truncated IS NULL"
)
_IS_REVISIT = "record_type = 'revisit' AND nvl(contains(profile, '/server-not-modified'), http_status = 304)"
_HAS_URL_AND_TIMESTAMP = "canonical_url IS NOT NULL AND captured_at IS NOT NULL"

# Approximate payload size in ordinary rows. Frequently revisited pages are salted sooner by this factor.
_ROWS_PER_PAYLOAD = 1_000


def resolve_revisits(records: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Return one row per not-modified revisit, including duplicates, with its ``outcome``:

    - ``resolved``: the row has the original ``payload`` and the merged ``http_headers``;
    - ``mismatch``: the latest prior response is a different version, so the right one wasn't archived;
    - ``unverified``: the revisit and the response share no validator, e.g. when headers are NULL;
    - ``no_original``: there is no strictly earlier, untruncated response with status 200;
    - ``unplaced``: the URL can't be parsed or the timestamp is missing.

    ``records`` must follow ``RECORD_SCHEMA``; extra columns are ignored. Timestamp ties between responses
    go to the greatest record ID. A NULL payload is treated as empty. Each URL's history is partitioned
    into time slices of ``slice_seconds`` so that no task processes all captures of a hot URL. Payloads
    are shuffled only once, in the final join.
    """
    captures = with_canonical_url(cast_to_schema(records, RECORD_SCHEMA), "target_uri")
    capture_index = materialize(
        select_columns(
            captures.filter(
                f"({_IS_FULL_RESPONSE} AND {_HAS_URL_AND_TIMESTAMP}) OR ({_IS_REVISIT})"
            ),
            "record_id",
            "canonical_url",
            "captured_at",
            is_full="record_type = 'response'",
            reply="IF(record_type = 'revisit', http_headers, NULL)",
        )
    )
    revisits = with_columns(
        capture_index.filter("NOT is_full"), capture=_capture_join_key("captured_at")
    )
    with_original_at = skew_join(
        revisits,
        _find_latest_prior_response(
            capture_index.filter(_HAS_URL_AND_TIMESTAMP), slice_seconds
        ),
        "capture",
        "left",
    )
    keyed_revisits = materialize(
        with_columns(with_original_at, capture=_capture_join_key("original_at"))
    )

    original_expr = "max(struct(record_id, http_headers, nvl(payload, X'') AS payload))"
    responses = with_columns(
        captures.filter(f"{_IS_FULL_RESPONSE} AND {_HAS_URL_AND_TIMESTAMP}"),
        capture=_capture_join_key("captured_at"),
    )
    joined = skew_join(
        keyed_revisits,
        responses,
        "capture",
        "left",
        _ROWS_PER_PAYLOAD,
        reduce_to={"original": original_expr},
    )
    validated = with_column_once(
        joined, "agreed", validators_match("original.http_headers", "reply")
    )
    return select_columns(
        validated,
        "record_id",
        "canonical_url",
        "captured_at",
        outcome=f"""CASE WHEN NOT ({_HAS_URL_AND_TIMESTAMP}) THEN 'unplaced' WHEN original_at IS NULL THEN 'no_original'
                    WHEN agreed THEN 'resolved' WHEN NOT agreed THEN 'mismatch' ELSE 'unverified' END""",
        original_id="original.record_id",
        original_at="original_at",
        http_headers=f"IF(agreed, {merge_headers('original.http_headers', 'reply')}, NULL)",
        payload="IF(agreed, original.payload, NULL)",
    )


def _find_latest_prior_response(
    capture_index: DataFrame, slice_seconds: int
) -> DataFrame:
    """Return the timestamp of the latest prior full response for each revisit's ``capture`` key.

    That response is either in the same time slice or the last one in an earlier slice.
    """
    slice_keys = ["canonical_url", "slice"]
    per_timestamp = aggregate(
        with_columns(
            capture_index, slice=f"floor(unix_seconds(captured_at) / {slice_seconds})"
        ),
        [*slice_keys, "captured_at"],
        full_at="max(IF(is_full, captured_at, NULL))",
        revisited="NOT min(is_full)",
    )
    per_slice = aggregate(per_timestamp, slice_keys, full_at="max(full_at)")
    latest_before_slice = select_columns(
        per_slice,
        *slice_keys,
        carried_at=f"max(full_at) {over(['canonical_url'], 'slice', FRAME_BEFORE_CURRENT_ROW)}",
    )
    latest_within_slice = with_columns(
        per_timestamp,
        within_at=f"max(full_at) {over(slice_keys, 'captured_at', FRAME_BEFORE_CURRENT_ROW)}",
    ).filter("revisited")
    candidates = latest_within_slice.join(latest_before_slice, slice_keys)
    return select_columns(
        candidates,
        capture=_capture_join_key("captured_at"),
        original_at="nvl(within_at, carried_at)",
    )


def _capture_join_key(timestamp_col: str) -> str:
    """Build a (URL, timestamp) join key. It is NULL if either is, so those rows are spread across partitions and never match."""
    return f"IF(canonical_url IS NULL OR {timestamp_col} IS NULL, NULL, named_struct('url', canonical_url, 'at', {timestamp_col}))"
