import math

import pytest
from pyspark.errors import SparkRuntimeException

from factorloom.operators import panel
from factorloom.operators.calendar import Calendar
from factorloom.sources.schemas import SCORES
from tests.support import day, frame, collect_sorted_rows


@pytest.fixture(scope="module")
def scores(spark):
    records = [
        ("B", day(2), 3.0),
        ("A.X", day(0), 1.0),
        ("A.X", day(0), 1.0),
        ("a", day(1), math.nan),
    ]
    return frame(
        spark, SCORES, [*records, ("nan", day(1), math.inf), ("", day(3), None)]
    )


def test_clean_panel_parses_dates_and_removes_duplicates(spark):
    records = [
        ("A", "20240101", math.inf),
        ("A", "20240101", math.inf),
        ("A", "240101", 1.0),
        (None, "20240101"),
    ]
    raw_df = frame(spark, {**SCORES, "trade_date": "string"}, records)
    assert collect_sorted_rows(panel.clean_panel(raw_df)) == [("A", day(0), None)]


def test_projections_and_filters(scores):
    assert panel.conform_columns(
        scores, ["score", "ts_code"], {"etf_score": "score"}
    ).columns == ["score", "ts_code"]
    assert collect_sorted_rows(panel.drop_missing(scores), "ts_code") == [
        ("A.X",),
        ("A.X",),
        ("B",),
    ]
    assert panel.drop_missing(scores, ["trade_date"]).count() == 6
    assert collect_sorted_rows(panel.get_distinct_codes(scores, "ts_code")) == [
        ("A.X",),
        ("B",),
        ("a",),
    ]
    assert [row.ts_code for row in panel.sort_panel(scores, limit=4).collect()] == [
        "",
        "A.X",
        "A.X",
        "B",
    ]


def test_find_self_mapped_rows_handles_missing_column(spark, scores):
    mapping_df = frame(
        spark,
        {"ts_code": "string", "etf_code": "string"},
        [("A", "A"), ("A", "a"), (None, None)],
    )
    assert collect_sorted_rows(panel.find_self_mapped_rows(mapping_df)) == [("A", "A")]
    assert panel.find_self_mapped_rows(scores).isEmpty()


def test_set_operations(spark, scores):
    other_df = frame(
        spark,
        {"trade_date": "date", "ts_code": "string"},
        [(day(2), "B"), (day(0), "B"), (day(9), "C")],
    )
    assert collect_sorted_rows(
        panel.find_common_keys(scores, other_df, "trade_date")
    ) == [(day(0),), (day(2),)]
    assert collect_sorted_rows(
        panel.filter_new_rows(other_df, scores), "ts_code", "trade_date"
    ) == [("B", day(0)), ("C", day(9))]
    unioned_rows = collect_sorted_rows(
        panel.union_batches(scores, other_df).filter("ts_code IN ('A.X', 'C')")
    )
    assert unioned_rows == [("A.X", day(0), 1), ("A.X", day(0), 1), ("C", day(9), None)]


def test_pivot_and_array_conversion(spark, scores):
    pivoted_df = panel.pivot_panel(scores, "etf_score", ["A.X", "B", "absent"])
    assert pivoted_df.columns == ["trade_date", "A.X", "B", "absent"]
    assert collect_sorted_rows(pivoted_df) == [
        (day(0), 1, None, None),
        (day(2), None, 3, None),
    ]

    clean_df = panel.clean_panel(scores)
    arrays_df = panel.panel_to_arrays(
        clean_df.filter("ts_code IN ('B', 'a')"), "etf_score", Calendar.of(clean_df)
    )
    assert collect_sorted_rows(arrays_df) == [
        ("B", [None, None, 3, None], 1),
        ("a", [None] * 4, 0),
    ]

    conflicting_df = scores.union(frame(spark, SCORES, [("B", day(2), 4.0)]))
    with pytest.raises(
        SparkRuntimeException, match="two different values of etf_score for B"
    ):
        panel.pivot_panel(conflicting_df, "etf_score", ["B"]).collect()


def test_sample_depends_only_on_seed_and_distinct_rows(spark):
    records = [(f"F{n % 40}", day(n // 40), float(n)) for n in range(400)]
    sample = collect_sorted_rows(panel.sample_keys(frame(spark, SCORES, records), n=25))
    assert len(set(sample) & set(records)) == 25
    skewed_df = frame(spark, SCORES, records[::-1] + [records[0]] * 3_000).repartition(
        5
    )
    assert collect_sorted_rows(panel.sample_keys(skewed_df, n=25)) == sample
    assert (
        collect_sorted_rows(
            panel.sample_keys(frame(spark, SCORES, records), n=25, seed=1)
        )
        != sample
    )
