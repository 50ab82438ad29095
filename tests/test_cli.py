import pytest

from factorloom.cli import main
from factorloom.operators.constituents import loss_ratio
from factorloom.queries.loading_sql import PENDING_RANGES
from factorloom.queries.scoring_sql import NIGHTLY_SCORE_REFRESH
from factorloom.sources.parquet import read_table
from tests.support import assert_tables_equal, run_sql


def test_list_and_query_commands(spark, market, folder, capsys):
    main(["list"])
    assert "pending_ranges " in capsys.readouterr().out
    main(
        ["query", "pending_ranges", market.path, "--output", (folder / "out").path],
        spark,
    )
    assert_tables_equal(
        read_table(folder / "out"), run_sql(market.path, PENDING_RANGES)
    )


@pytest.mark.exhaustive
def test_warehouse_commands_end_to_end(spark, market, warehouse, capsys):
    def run_commands(*commands: str) -> None:
        for command in commands:
            main(
                [command, market.path, warehouse.root.path, "--as-of", "2025-06-27"],
                spark,
            )

    run_commands(
        "import-bars", "build", "nightly", "repair", "export", "backtest", "profile"
    )
    assert_tables_equal(
        warehouse.scores.read(),
        run_sql(market.path, NIGHTLY_SCORE_REFRESH).drop_columns("is_new"),
    )
    stdout = capsys.readouterr().out
    assert "sharpe_ratio" in stdout and "outlier_share" in stdout

    run_commands("stream", "full-load")
    assert_tables_equal(
        warehouse.loss_ratios.read(), loss_ratio(warehouse.stock_bars.read())
    )
    assert all(
        t.exists()
        for t in (
            warehouse.index_bars,
            warehouse.long_signals,
            warehouse.hourly_arrivals,
        )
    )
