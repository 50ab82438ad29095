"""Tests for filtering rows by a key set that is too large to broadcast."""

import math

import pytest

from factorloom.functions.sql import select_columns
from factorloom.operators.joins import MAX_TASK_ROWS_CONF_KEY, GroupStats
from factorloom.operators.key_screen import BlockedBloomFilter
from tests.support import collect_sorted_rows, settings


@pytest.mark.parametrize(("max_blocks", "n_bits"), [(1_000, 32_768), (4, 4_096)])
def test_bloom_filter_has_no_false_negatives_and_expected_false_positive_rate(
    spark, max_blocks, n_bits
):
    df = spark.range(50_000)
    bloom_filter = BlockedBloomFilter(
        df.filter("id % 25 = 0"), "xxhash64(id)", 2_000, max_blocks
    )
    passed_ids, rejected_ids = (
        filter_fn(df).toArrow()["id"].to_pylist()
        for filter_fn in (bloom_filter.passed, bloom_filter.stopped)
    )
    assert set(range(0, 50_000, 25)) <= set(passed_ids)
    assert (len(passed_ids) - 2_000) / 48_000 == pytest.approx(
        (1 - math.exp(-8_000 / n_bits)) ** 4, rel=0.05, abs=0.005
    )
    assert sorted(passed_ids + rejected_ids) == list(range(50_000))
    assert "hashpartitioning" not in str(
        bloom_filter.passed(df)._jdf.queryExecution().executedPlan()
    )


@pytest.mark.parametrize("task_rows", [250_000, 2])
def test_matched_and_unmatched_rows_are_exact_with_hot_null_and_narrower_typed_keys(
    spark, task_rows
):
    df = select_columns(
        spark.range(900),
        "id",
        key="CASE id % 9 WHEN 0 THEN NULL WHEN 1 THEN 4 WHEN 2 THEN 5 ELSE id END",
    )
    even_keys_df = select_columns(
        spark.range(0, 1_800, 2), key="int(nullif(id, 0))", figure="-id"
    )
    with settings(spark, {MAX_TASK_ROWS_CONF_KEY: task_rows}):
        stats = GroupStats(even_keys_df, ["key"])
        matched_rows = collect_sorted_rows(stats.matching(df))
        unmatched_rows = collect_sorted_rows(stats.lacking(df))
    assert matched_rows == [
        (row_id, key, -(key or 0))
        for row_id, key in collect_sorted_rows(df)
        if (key or 0) % 2 == 0
    ]
    assert unmatched_rows == [
        (row_id, key) for row_id, key in collect_sorted_rows(df) if (key or 0) % 2
    ]
