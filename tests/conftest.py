import inspect
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from landlattice.execution import BROADCAST_LIMIT_SETTING
from landlattice.jobs import JOBS
from landlattice.session import build_session
from landlattice.sources.tables import Namespace
from tests.odd_rows import make_edge_case_rows
from tests.samples import write_datasets

DEFAULT_SCALE = "sf0.001"


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default=DEFAULT_SCALE,
        help="the folder under TEST_DATA_DIR that jobs are checked on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a non-UTC zone to check that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Australia/Melbourne",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Return a directory of input tables at the selected scale factor, with synthetic edge-case rows appended."""
    source_dir = os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale", DEFAULT_SCALE)
    )
    rows = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist() + edge_cases
        for name, edge_cases in make_edge_case_rows().items()
    }
    return write_datasets(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def tables(spark):
    return Namespace(spark, f"test_{uuid.uuid4().hex[:8]}")


@pytest.fixture(scope="session")
def run_jobs(spark):
    """Provide a function that runs jobs concurrently in separate namespaces and returns a completed future per job."""

    def run_job(name: str, input_dir: str):
        takes_namespace = "namespace" in inspect.signature(JOBS[name]).parameters
        options = (
            {"namespace": f"test_{uuid.uuid4().hex[:8]}"} if takes_namespace else {}
        )
        return JOBS[name](spark, input_dir, **options).toArrow()

    def run_all(names, input_dir: str) -> dict:
        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(run_job, name, input_dir) for name in names}

    return run_all


@pytest.fixture(scope="module")
def selected_jobs(request):
    """Return the ``name`` parameters of the tests selected to run in the current module."""
    cases = (
        item
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    )
    return [case.callspec.params["name"] for case in cases]


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test twice: once broadcasting small lookup tables, and once forcing shuffle joins."""
    if request.param == "shuffled":
        spark.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    yield request.param
    spark.conf.unset(BROADCAST_LIMIT_SETTING)
