import math
import random

import pytest

from factorloom.operators import constituents
from factorloom.operators.components import connected_components
from factorloom.sources.schemas import MEMBER_FEED, PANEL, STOCK_FUND_MAP
from tests.support import day, frame, collect_sorted_rows

BARS_SCHEMA = {**PANEL, "pct_chg": "double", "etf_code": "string"}
EDGES_SCHEMA = {"a": "string", "b": "string"}


def test_loss_ratio_counts_finite_negative_returns_and_drops_unmapped_stocks(spark):
    pct_changes = [-1.0, 0.0, 2.0, None, math.nan, -math.inf, -0.0, -3.0]
    records = [(f"S{n}", day(0), pct_chg, "F") for n, pct_chg in enumerate(pct_changes)]
    bars = frame(spark, BARS_SCHEMA, [*records, ("X", day(0), -1.0, None)])
    assert collect_sorted_rows(constituents.loss_ratio(bars)) == [
        ("F", day(0), 8, 2, 0.25)
    ]


def test_add_fund_code_handles_stock_in_multiple_funds(spark):
    mapping = frame(
        spark,
        STOCK_FUND_MAP,
        [(1, "S", "nan"), (2, "S", "Z"), (3, "S", "A"), (4, "S", "A")],
    )
    bars = frame(spark, PANEL, [("S", day(0)), ("unmapped", day(0))])

    def get_fund_codes(*args):
        return [
            fund
            for _, fund in collect_sorted_rows(
                constituents.add_fund_code(bars, *args), "ts_code", "etf_code"
            )
        ]

    assert get_fund_codes(mapping) == ["Z", None]
    assert get_fund_codes(mapping.drop("line_no")) == ["A", None]
    assert get_fund_codes(mapping, False) == ["A", "Z", None]


def test_overlapping_membership_intervals_count_bars_once_and_exclude_out_date(spark):
    intervals = [
        ("20240102", "20240105"),
        ("20240103", "20240104"),
        ("20240102", "20240103"),
        ("20240107", ""),
    ]
    invalid_intervals = [
        ("20240101", "junk"),
        ("2024-01-01", None),
        ("20240106", "20240101"),
    ]
    members = frame(
        spark,
        MEMBER_FEED,
        [
            (n, "I", "S", None, *s)
            for n, s in enumerate(intervals * 2 + invalid_intervals)
        ],
    )
    bars = frame(spark, BARS_SCHEMA, [("S", day(n), -1.0) for n in range(8)])
    actual = collect_sorted_rows(
        constituents.compute_point_in_time_loss_ratio(bars, members),
        "trade_date",
        "n_stocks",
    )
    assert actual == [(day(n), 1) for n in (1, 2, 3, 6, 7)]


def test_connected_components_of_shuffled_chain_star_and_ring(spark, either_way):
    nodes = [f"N{n:02d}" for n in range(44)]
    random.Random(2).shuffle(nodes)
    chain = nodes[:20]
    star = nodes[20:40]
    ring = nodes[40:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((max(star), node) for node in star),
        *zip(ring, ring[1:] + ring[:1], strict=True),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(
        connected_components(frame(spark, EDGES_SCHEMA, edges * 2))
    ) == sorted(expected)


@pytest.mark.parametrize("shared", [True, False])
def test_funds_are_grouped_only_when_they_share_a_stock(spark, shared):
    holdings = [
        ("S", "B"),
        ("S" if shared else "B", "A"),
        ("T", "A"),
        ("T", "A"),
        ("nan", "C"),
        ("S", ""),
    ]
    mapping = frame(
        spark, STOCK_FUND_MAP, [(n, *holding) for n, holding in enumerate(holdings)]
    )
    expected = (
        [("A", "A", 2, 2), ("B", "A", 2, 2)]
        if shared
        else [("A", "A", 1, 2), ("B", "B", 1, 1)]
    )
    assert (
        collect_sorted_rows(constituents.find_fund_overlap_groups(mapping)) == expected
    )
