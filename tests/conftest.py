import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cabtrace.session import MAX_BROADCAST_BYTES_CONF, MAX_ROWS_PER_KEY_CONF
from tests import awkward
from tests.helpers import create_isolated_session, write_input_tables

# The tests run many tiny jobs, so the JVM's optimising JIT compiler only adds overhead.
QUICK_START_JVM = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with DST; results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", QUICK_START_JVM)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Create a session with low limits, so small inputs hit the large-table and hot-key paths."""
    limits = {MAX_ROWS_PER_KEY_CONF: 10, MAX_BROADCAST_BYTES_CONF: 0}
    return create_isolated_session(
        spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def folders(tiny_dir: str, small_dir: str, tmp_path_factory) -> dict[str, str]:
    """Map each test dataset name to its input directory."""
    return {
        "tiny": tiny_dir,
        "small": small_dir,
        "awkward": write_input_tables(
            tmp_path_factory.mktemp("awkward"), **awkward.tables()
        ),
        "empty": write_input_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module", autouse=True)
def run_side_by_side(request, tmp_path_factory) -> None:
    """Run a module's tests marked `side_by_side` concurrently, since tiny Spark jobs mostly wait.

    These tests may use their own parameters, `tmp_path`, and module- or session-scoped fixtures.
    """

    def resolve_argument(item: pytest.Function, name: str):
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return request.getfixturevalue(name)

    with ThreadPoolExecutor(max_workers=6) as pool:
        for item in request.session.items:
            if item.module is request.module and item.get_closest_marker(
                "side_by_side"
            ):
                param_names = inspect.signature(item.function).parameters
                kwargs = {name: resolve_argument(item, name) for name in param_names}
                item.stash[OUTCOME_KEY] = pool.submit(item.function, **kwargs)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the stashed outcome of a test that has already run in the thread pool."""
    if OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True
