import pytest

from factorloom.operators.joins import MAX_TASK_ROWS_CONF_KEY
from factorloom.session import get_or_create_local_session
from factorloom.sources.folders import Folder
from factorloom.sources.market import Market
from factorloom.sources.warehouse import Warehouse
from tests import odd_market
from tests.support import data_dir, settings, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_local_session(
        memory="4g",
        settings={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def warehouse(folder):
    return Warehouse(folder / "warehouse")


@pytest.fixture
def tiny_tasks(spark):
    """Lower the per-task row limit so that small inputs exercise the code paths for oversized groups and hot keys."""
    with settings(spark, {MAX_TASK_ROWS_CONF_KEY: 4}):
        yield


@pytest.fixture(params=["whole", "sliced"])
def either_way(request):
    if request.param == "sliced":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture(scope="session")
def market(spark, tmp_path_factory):
    return Market(
        spark,
        write_inputs(tmp_path_factory.mktemp("odd_market"), **odd_market.tables()),
    )
