import random
import re

import numpy as np
import pytest

from factorloom.functions.sql import aggregate, with_columns
from factorloom.operators.cross_section import filter_top_n
from factorloom.operators.groups import (
    MixedGroups,
    SlicedGroups,
    UnslicedGroups,
    profile_groups,
)
from factorloom.operators.joins import MAX_TASK_ROWS_CONF_KEY, GroupStats, skew_join
from tests.support import assert_tables_equal, frame, collect_sorted_rows, settings

SCHEMA = {"id": "int", "g": "string", "x": "double"}
QUANTILES = {"lowest": 0.0, "p01": 0.01, "p37": 0.37, "median": 0.5, "highest": 1.0}
NO_BROADCAST_OR_COALESCING = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture(scope="module")
def records():
    rng = random.Random(3)
    values_by_group = {
        "mostly zero": [
            rng.choice([0.0, -0.0, None, rng.gauss(0, 1)]) for _ in range(600)
        ],
        "coarse": [float(rng.randrange(9)) for _ in range(200)],
        "constant": [0.1] * 60,
        "missing": [None] * 60,
        "single": [4.0],
        None: [rng.random() for _ in range(50)],
    }
    return [
        (n, *row)
        for n, row in enumerate((g, x) for g, xs in values_by_group.items() for x in xs)
    ]


def get_group_values(records, groups, group_key):
    return np.array(
        [
            x
            for _, key, x in records
            if x is not None and (key == group_key or not groups.by)
        ]
    )


@pytest.fixture(
    params=[
        UnslicedGroups(("g",)),
        SlicedGroups(("g",), 20),
        SlicedGroups((), 3),
        "mixed",
    ],
    ids=repr,
)
def groups(request, spark, records):
    if request.param != "mixed":
        return request.param
    with settings(spark, {MAX_TASK_ROWS_CONF_KEY: 55}):
        return profile_groups(frame(spark, SCHEMA, records), ["g"])


def test_ranks_match_brute_force_counts(spark, records, groups):
    expected = []
    for row_id, group_key, x in records:
        values = get_group_values(records, groups, group_key)
        expected.append(
            (row_id, None, None, None)
            if x is None
            else (row_id, sum(values < x), sum(values <= x), len(values))
        )
    assert (
        collect_sorted_rows(
            groups.with_ranks(frame(spark, SCHEMA, records), "x"),
            "id",
            "_below",
            "_upto",
            "_n",
        )
        == expected
    )


def test_quantiles_match_numpy(spark, records, groups):
    df = frame(spark, SCHEMA, records)
    summary_rows = groups.summarize(df, "x", QUANTILES, n="count(x)").collect()
    assert len(summary_rows) == (6 if groups.by else 1)
    enriched_rows = groups.with_aggregates(
        groups.with_quantiles(df, "x", **QUANTILES), n="count(x)"
    ).collect()
    assert len(enriched_rows) == len(records)
    for row in [*summary_rows, *enriched_rows[::40]]:
        values = get_group_values(records, groups, row.asDict().get("g"))
        expected = [
            np.quantile(values, p) if len(values) else None for p in QUANTILES.values()
        ]
        assert [row[name] for name in QUANTILES] == pytest.approx(expected, abs=1e-15)
        assert row.n == len(values)


def test_groups_are_sliced_only_when_one_is_oversized(spark):
    uniform_df = with_columns(spark.range(30_000), g="id % 100")
    assert isinstance(profile_groups(uniform_df, ["g"]), UnslicedGroups)
    assert isinstance(
        profile_groups(with_columns(uniform_df, g="IF(id % 3 = 0, 0, g)"), ["g"]),
        MixedGroups,
    )
    assert isinstance(profile_groups(uniform_df), SlicedGroups)
    with settings(spark, {MAX_TASK_ROWS_CONF_KEY: 200}):
        assert isinstance(profile_groups(uniform_df, ["g"]), SlicedGroups)


def test_group_oversized_only_by_duplicates_is_not_sliced_after_deduplication(spark):
    raw_df = (
        spark.range(30_000)
        .selectExpr("IF(id % 2 = 0, 0, id) AS id")
        .selectExpr("id", "id % 100 AS g")
    )
    strategies = []
    profile_groups(raw_df, ["g"]).apply(
        raw_df.distinct(), lambda df, strategy: strategies.append(strategy) or df
    )
    assert strategies == [UnslicedGroups(("g",))]


def get_largest_task_share(df, required_column: str) -> float:
    task_counts_df = aggregate(
        with_columns(df, task="spark_partition_id()"),
        ["task"],
        n="count(*)",
        used=f"max({required_column})",
    )
    row_counts = [row.n for row in task_counts_df.collect()]
    return max(row_counts) / sum(row_counts)


def test_ranking_avoids_skew_from_hot_groups_hot_values_and_nulls(spark):
    df = with_columns(
        spark.range(90_000),
        g="0",
        x="CASE id % 3 WHEN 0 THEN 0D WHEN 1 THEN sin(id) END",
    )
    with settings(spark, NO_BROADCAST_OR_COALESCING):
        assert (
            get_largest_task_share(profile_groups(df).with_ranks(df, "x"), "_below")
            < 0.2
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_distributes_hot_keys_and_matches_plain_join(spark, how):
    left_df = with_columns(
        spark.range(30_000), k="CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 500 END"
    )
    right_df = spark.range(800).selectExpr("id % 400 AS k", "id AS partner")
    with settings(spark, {**NO_BROADCAST_OR_COALESCING, MAX_TASK_ROWS_CONF_KEY: 200}):
        joined_df = skew_join(left_df, right_df, "k", how, fan_out=2)
        assert get_largest_task_share(left_df.join(right_df, "k", how), "partner") > 0.4
        assert get_largest_task_share(joined_df, "partner") < 0.2
        assert_tables_equal(joined_df, left_df.join(right_df, "k", how))


def test_group_stats_are_joined_when_too_large_to_broadcast(spark, records, tiny_tasks):
    df = frame(spark, SCHEMA, records)
    with_counts_df = GroupStats(aggregate(df, ["g"], n="count(*)"), ["g"]).attach(df)
    assert all(
        row.n == row.found
        for row in aggregate(with_counts_df, ["g", "n"], found="count(*)").collect()
    )


def test_skew_join_salts_all_hot_keys_regardless_of_count(spark):
    df = with_columns(spark.range(20 * 12_000), k="id % 12000")
    with settings(spark, {**NO_BROADCAST_OR_COALESCING, MAX_TASK_ROWS_CONF_KEY: 1}):
        joined_df = with_columns(
            skew_join(df, spark.range(12_000).toDF("k"), "k"),
            task="spark_partition_id()",
        )
        key_counts_df = aggregate(
            joined_df, ["k"], n_rows="count(*)", n_tasks="count(DISTINCT task)"
        )
        assert key_counts_df.filter("n_rows = 20 AND n_tasks > 1").count() == 12_000


def test_top_n_above_window_group_limit_still_slices_oversized_date(spark):
    df = with_columns(
        spark.range(40_000),
        trade_date="DATE '2024-01-01' + int(id % 100 = 0)",
        x="double(id div 3)",
    )
    with settings(spark, NO_BROADCAST_OR_COALESCING):
        top_n_df = filter_top_n(df, "x", 501)
        assert re.search(
            r"hashpartitioning\(trade_date#\d+, _slice",
            str(top_n_df._jdf.queryExecution().executedPlan()),
        )
        assert_tables_equal(top_n_df.filter("place <= 500"), filter_top_n(df, "x", 500))
