import os

import pytest

from tests import odd_tables
from tests.support import Tables
from touchline.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="built",
        help="comma-separated inputs on which every report is checked: 'built' (small odd tables "
        "that the tests make), 'empty', or folders under TEST_DATA_DIR such as sf0.01",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("tables", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        # Use a half-hour UTC offset with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("local[3]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def built(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd-tables")
    odd_tables.write(folder)
    return Tables(folder)


@pytest.fixture(scope="session")
def small():
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium():
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    if request.param == "built":
        return request.getfixturevalue("built")
    if request.param == "empty":
        folder = tmp_path_factory.mktemp("empty-tables")
        odd_tables.write(folder, empty=True)
        return Tables(folder)
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], request.param))
