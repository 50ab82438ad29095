import csv
import datetime as dt
import math
import random
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from factorloom.operators import distribution
from factorloom.operators.constituents import get_stock_fund_mapping
from factorloom.operators.csv_lines import parse_bar_lines
from factorloom.plans import checks, files, loads, reports
from factorloom.queries.inputs import AS_OF
from factorloom.queries.loading_sql import INDEX_BARS_FULL_LOAD
from factorloom.settings import TradingRule
from factorloom.sources.csv import (
    read_export,
    read_reference_list,
    read_numbered_export,
    read_panel,
    write_csv,
)
from factorloom.sources.market import Market
from factorloom.sources.parquet import read_table
from factorloom.sources.schemas import FUND_BARS, INDEX_BARS, PANEL, SCORES, SIGNALS
from factorloom.sources.text_lines import read_folder_lines
from tests.support import (
    assert_tables_equal,
    column,
    day,
    frame,
    collect_sorted_rows,
    run_sql,
    settings,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 700,
    "spark.sql.files.openCostInBytes": 1,
}


def test_read_reference_list_handles_bom_crlf_nan_and_multiline_fields(
    folder, tmp_path
):
    content = '\ufeffcode,note,day,close\r\n甲,"two\r\nlines",20240101,1.5\r\nnan,,2024-01-02,nan'
    (tmp_path / "list.csv").write_bytes(content.encode())
    df = read_reference_list(
        folder / "list.csv",
        {"line_no": "bigint", "close": "double", "day": "date", "code": "string"},
    )
    assert collect_sorted_rows(df) == [(1, 1.5, day(0), "甲"), (2, None, day(1), None)]


def test_large_csv_is_read_in_multiple_partitions_and_numbered_without_shuffle(
    spark, folder, tmp_path
):
    lines = "".join(f"{n:06d},2024-01-01,{n}\n" for n in range(300))
    (tmp_path / "big.csv").write_text(f"ts_code,trade_date,etf_score\n{lines}")
    with settings(spark, SMALL_SPLITS_CONF):
        numbered_df = read_numbered_export(folder / "big.csv", SCORES)
        for df in (read_panel(folder / "big.csv", ["etf_score"]), numbered_df):
            assert df.selectExpr("spark_partition_id()").distinct().count() > 5
        assert [(row.row_no, row.etf_score) for row in numbered_df.collect()] == list(
            enumerate(range(300), 1)
        )


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("ts_code,trade_date,open\nA,20240101,1", "lacks the columns: close"),
        ("ts_code,trade_date,close\nA,01/02/2024,1", "no readable trade_date"),
        ("ts_code,trade_date,close\nA,20240101,one", "close is not a number: one"),
    ],
)
def test_read_panel_raises_on_malformed_csv(folder, tmp_path, content, message):
    (tmp_path / "prices.csv").write_text(content)
    with pytest.raises((ValueError, SparkRuntimeException), match=message):
        read_panel(folder / "prices.csv", ["close"]).collect()


def test_review_strategy_backtests_external_csvs_regardless_of_layout(folder, tmp_path):
    prices = "\ufeffclose,vol,trade_date,ts_code\r\n10,1,2024-01-01,A\r\n12,,2024-01-02,A\r\n5,1,20240101,B\r\n9,1,,A"
    scores = "ts_code,trade_date,etf_score,robust_z,score_rank,signal\n"
    scores += "A,20240101,2,,1,0\nB,20240101,1,,0,0\nA,20240102,nan,,,0"
    (tmp_path / "prices.csv").write_bytes(prices.encode())
    (tmp_path / "scores.csv").write_text(scores)
    paths = folder / "prices.csv", folder / "scores.csv", folder / "review"
    daily_df = (
        reports.review_strategy(*paths, day(0), TradingRule(picks=1, fee=0.0))
        .drop("pick_rule")
        .distinct()
    )
    assert collect_sorted_rows(daily_df) == [
        (day(0), 1, 1, 0, 0),
        (day(1), 0, 0, 1, pytest.approx(0.1)),
    ]
    assert (
        collect_sorted_rows(
            read_table(paths[2] / "backtest"), "n_funds", "n_buys", "total_return"
        )
        == [(2, 1, 0.1)] * 2
    )
    assert collect_sorted_rows(
        read_table(paths[2] / "score_distribution/2024-01-01/summary"), "n_total", "p50"
    ) == [(3, 1.5)]


def test_load_from_lists_reports_every_listed_code_and_is_idempotent(
    market, folder, warehouse
):
    table_names = ("industries", "industry_funds", "stock_fund_map")
    for name in table_names:
        df = market.read(name)
        write_csv(df.orderBy(df.columns[0]).drop("line_no"), folder / name)
    load_args = (warehouse, market, *(folder / name for name in table_names), AS_OF)
    first_run = loads.load_from_lists(*load_args).collect()
    assert_tables_equal(
        warehouse.index_bars.read(), run_sql(market.path, INDEX_BARS_FULL_LOAD)
    )
    stock_rows = [row for row in first_run if row.kind == "stock"]
    assert sorted(
        (row.ts_code, row.etf_code) for row in stock_rows
    ) == collect_sorted_rows(get_stock_fund_mapping(market.read(table_names[2])))
    assert (
        sum(row.n_added for row in stock_rows)
        == warehouse.stock_bars.read().count()
        > 0
    )
    assert [row.n_added for row in loads.load_from_lists(*load_args).collect()] == [
        0
    ] * len(first_run)


def test_market_source_reads_csv_reference_list_in_line_order(spark, tmp_path):
    lines = "".join(f"F,ignored,{n:06d}\r\n" for n in range(300))
    (tmp_path / "stock_fund_map.csv").write_bytes(
        f"\ufeffetf_code,note,con_code\r\n{lines}".encode()
    )
    with settings(spark, SMALL_SPLITS_CONF):
        mapping_df = Market(spark, str(tmp_path)).read("stock_fund_map")
        assert column(mapping_df, "con_code", order="line_no") == [
            f"{n:06d}" for n in range(300)
        ]


def test_csv_export_round_trips_strings_and_numbers_exactly(spark, folder):
    # Synthetic edge-case strings.
    rng = random.Random(9)
    tokens = [
        "nan",
        "NaN",
        " ",
        "\t",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r\n",
        "\r",
        "#",
        "'",
        "名",
        "\u3000",
        "😀",
    ]
    texts = [
        *tokens,
        None,
        "长" * 20_000,
        *("".join(rng.choices(tokens, k=3)) for _ in range(500)),
    ]
    records = [
        (text, n, rng.gauss(0, 1) * 10 ** rng.randrange(-300, 300), text)
        for n, text in enumerate(texts)
    ]
    schema = {"first": "string", "n": "int", "x": "double", "last": "string"}
    for rows in (records[:3], records):
        write_csv(frame(spark, schema, rows), folder / "export")
    assert (
        sorted(
            map(tuple, read_export(folder / "export", schema).collect()),
            key=lambda r: r[1],
        )
        == records
    )


def test_sorted_export_preserves_order_across_part_files(market, folder):
    with settings(market.spark, {"spark.sql.adaptive.enabled": False}):
        files.export_fund_bars(market.read("fund_bars"), folder / "bars")
    part_files = sorted(Path(folder.path, "bars").glob("*.csv"))
    tables = [
        list(csv.reader(part_file.read_text("utf-8").splitlines()))
        for part_file in part_files
    ]
    assert len(tables) > 1 and all(table[0] == list(FUND_BARS) for table in tables)
    lines = [line for table in tables for line in table[1:]]
    assert lines == sorted(lines)
    assert all(
        math.isfinite(float(field)) for line in lines for field in line[2:] if field
    )
    numbered_rows = collect_sorted_rows(
        files.read_fund_bar_export(folder / "bars"), "row_no", "ts_code"
    )
    assert numbered_rows == [(n, line[0]) for n, line in enumerate(lines, start=1)]


def test_parse_bar_lines_assigns_first_matching_status(spark):
    # Synthetic malformed lines.
    invalid_numbers = ("--", " 1", "1d", "0x1p3", "NaN", "1e999")
    expected_by_line = {
        'A,20240101," a,""b"" ",-1.5e3': ("ok", ' a,"b" ', -1500),
        '"A",2024-01-01,"nan",""': ("ok", None, None),
        f'A,20240101,"{"x," * 50_000}",.5': ("ok", "x," * 50_000, 0.5),
        "A,20240101,n": ("bad_shape", None, None),
        "A,20240101,n,1,": ("bad_shape", None, None),
        'A,20240101,"n,1': ("bad_shape", None, None),
        'A,20240101,"n"x,1': ("bad_shape", None, None),
        'A,20240101,n"x,1': ("bad_shape", None, None),
        '"",' * 50_000: ("bad_shape", None, None),
        " ": ("bad_shape", None, None),
        "nan,20240101,n,--": ("bad_key", None, None),
        "A,20240230,n,1": ("bad_key", None, None),
        "A,2024-01-01 00:00:00,n,1": ("bad_key", None, None),
        **{f"A,20240101,n,{x}": ("bad_number", None, None) for x in invalid_numbers},
    }
    lines_df = frame(
        spark,
        {"line_no": "bigint", "line": "string"},
        enumerate(["header", "", *expected_by_line], start=1),
    )
    parsed_df = parse_bar_lines(
        lines_df, {**PANEL, "name": "string", "close": "double"}
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(parsed_df, "line_no", "status", "name", "close")
    ] == list(expected_by_line.values())


def test_folder_import_numbers_lines_across_file_splits(
    spark, folder, tmp_path, warehouse
):
    lines = [
        "\ufeff" + ",".join(INDEX_BARS),
        *(f"I{n},20240101,名{',1' * 12}" for n in range(2, 101)),
    ]
    lines[39], lines[76] = "", "cut,off"
    (tmp_path / "drops").mkdir()
    (tmp_path / "drops/a.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "drops/b.csv").write_bytes("\n".join([*lines[:3], "junk", ""]).encode())
    with settings(spark, SMALL_SPLITS_CONF):
        parsed_df = files.import_index_csv(
            read_folder_lines(folder / "drops"), warehouse
        )
    assert parsed_df.filter("ts_code = 'I' || line_no").count() == 99
    accepted_df = read_table(warehouse.accepted("index_csv"))
    assert (accepted_df.count(), dict(accepted_df.dtypes)) == (99, INDEX_BARS)
    assert collect_sorted_rows(
        read_table(warehouse.quarantine("index_csv")).drop("file_id")
    ) == [
        ("a.csv", 77, "bad_shape", "cut,off"),
        ("b.csv", 4, "bad_shape", "junk"),
    ]


def test_feed_rows_are_either_accepted_or_quarantined_unchanged(
    market, warehouse, caplog
):
    feed_df = market.read("stock_feed")
    with caplog.at_level("INFO", "factorloom"):
        checks.check_stock_feed(feed_df, market.read("stock_fund_map"), warehouse)
    accepted_df = read_table(warehouse.accepted("stock_feed"))
    rejected_df = read_table(warehouse.quarantine("stock_feed"))
    assert accepted_df.count() + rejected_df.count() == feed_df.distinct().count()
    assert rejected_df.drop("status").exceptAll(feed_df).isEmpty()
    assert accepted_df.filter("isnan(close) OR trade_date IS NULL").isEmpty()
    assert f"'ok': {accepted_df.select(*PANEL).distinct().count()}" in caplog.text


def test_export_close_matrix_writes_date_index_and_rejects_conflicting_closes(
    spark, folder
):
    keys = [("A", "20240102"), ("B", "20240101")]
    bars = [{"ts_code": code, "trade_date": date, "close": 1.0} for code, date in keys]
    matrix_df = files.export_close_matrix(frame(spark, FUND_BARS, bars), folder)
    assert collect_sorted_rows(matrix_df) == [("A", [None, 1], 1), ("B", [1, None], 1)]
    assert collect_sorted_rows(read_table(folder / "dates")) == [
        (0, day(0)),
        (1, day(1)),
    ]
    with pytest.raises(SparkRuntimeException, match="two different values of close"):
        files.export_close_matrix(
            frame(spark, FUND_BARS, [*bars, {**bars[0], "close": 2.0}]), folder
        )


def test_backtest_report_applies_trading_config_and_rejects_conflicting_scores(
    spark, folder
):
    closes = {("A", "20240101"): 10.0, ("A", "20240102"): 12.0, ("B", "20240101"): 5.0}
    bars = [
        {"ts_code": code, "trade_date": date, "close": close}
        for (code, date), close in closes.items()
    ]
    signals = [
        ("A", day(0), 2.0, None, 1.0),
        ("B", day(0), 1.0, None, 0.0),
        ("A", day(1), 1.0, None, 1.0),
    ]
    paths = (folder / "prices", folder / "signals", folder / "curves")
    write_csv(frame(spark, FUND_BARS, bars * 2), paths[0])
    write_csv(frame(spark, SIGNALS, signals * 2), paths[1])
    report_df = reports.build_backtest_report(
        *paths, TradingRule(picks=1, cash=100.0, fee=0.0)
    )
    assert (
        collect_sorted_rows(report_df, "n_funds", "n_buys", "total_return")
        == [(2, 1, 0.1)] * 2
    )
    assert read_table(paths[2]).selectExpr(
        "count(*)", "max(account_value)"
    ).first() == (8, 120)

    write_csv(
        frame(spark, SIGNALS, [*signals, ("A", day(0), 3.0, None, 1.0)]), paths[1]
    )
    with pytest.raises(
        SparkRuntimeException, match="two different values of etf_score"
    ):
        reports.build_backtest_report(*paths)


def test_distribution_report_writes_summary_and_chart_data(spark, folder):
    write_csv(
        frame(
            spark,
            SCORES,
            [("A", day(n), float(n * n) if n else None) for n in range(10)],
        ),
        folder / "csv",
    )
    report_df = reports.build_score_distribution_report(
        folder / "csv", folder / "report", dt.date(2025, 1, 2)
    )
    assert collect_sorted_rows(report_df, "n_total", "n_missing", "p50") == [
        (10, 1, 25)
    ]
    output_dir = folder / "report" / "2025-01-02"
    row_counts = {
        name: read_table(output_dir / name).count() for name in output_dir.names()
    }
    assert row_counts == {
        "summary": 1,
        "histogram": 3,
        "density": 200,
        "box": 1,
        "ecdf": 9,
        "qq": 9,
        "heatmap": 9,
    }


@pytest.mark.parametrize(
    "values", [[], [None], [2] * 5, [None, -40, 1, 1, 1, 2, 2.5, 3, 4, 90, 90]]
)
def test_distribution_report_with_shared_scans_matches_standalone_operators(
    spark, folder, values
):
    scores_df = frame(
        spark, SCORES, [("A", day(n), value) for n, value in enumerate(values)]
    )
    write_csv(scores_df, folder / "csv")
    report_df = reports.build_score_distribution_report(folder / "csv", folder, day(0))
    stat_columns = "n_total", "n_valid", "p01", "p50", "p95", "skewness", "k2"
    assert_tables_equal(
        report_df.select(*stat_columns),
        distribution.describe_scores(scores_df, "etf_score").select(*stat_columns),
    )
    standalone_charts = {
        "histogram": distribution.histogram(scores_df, "etf_score"),
        "density": distribution.compute_kde(scores_df, "etf_score"),
        "box": distribution.compute_box_summary(
            scores_df,
            "etf_score",
            distribution.compute_iqr_fences(scores_df, "etf_score"),
        ),
    }
    for name, expected in standalone_charts.items():
        assert_tables_equal(read_table(folder / day(0).isoformat() / name), expected)
