import pytest

from propstar.runtime import build_session
from propstar.sources.tables import INPUT_SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, get_data_dir, settings, write_inputs

DATA_KINDS = ("typical", "awkward", "empty")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_SCHEMAS, [])
    )


def _each_data_dir(request, spark):
    """Yield the requested input directory. Edge-case data runs with many partitions and a time zone far from UTC."""
    if request.param == "awkward":
        with settings(
            spark,
            {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "America/Los_Angeles"},
        ):
            yield request.getfixturevalue("awkward_dir")
    else:
        yield (
            request.getfixturevalue("empty_dir")
            if request.param == "empty"
            else get_data_dir("sf0.01")
        )


@pytest.fixture(params=DATA_KINDS)
def data_dir(request, spark):
    yield from _each_data_dir(request, spark)


@pytest.fixture(params=DATA_KINDS, scope="module")
def module_data_dir(request, spark):
    yield from _each_data_dir(request, spark)
