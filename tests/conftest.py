import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from kinoptic import create_session
from kinoptic.session import BROADCAST_ROWS_KEY, SINGLE_TASK_ROWS_KEY
from kinoptic.sources.tables import SCHEMAS
from tests.awkward import write_edge_case_tables
from tests.support import stored_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def larger_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def settings(spark):
    """Return a function that sets Spark config values for the duration of the test."""
    changed_keys = []

    def set_conf(overrides):
        changed_keys.extend(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(settings):
    """Disable broadcast joins and single-task ranking to force the large-table code paths."""
    settings(
        {
            BROADCAST_ROWS_KEY: "-1",
            SINGLE_TASK_ROWS_KEY: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, tiny_dir):
    output_dir = write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    return write_tables(
        output_dir, model_weights=stored_table(tiny_dir, "model_weights")
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory, tiny_dir):
    tables = dict.fromkeys(SCHEMAS, []) | {
        "model_weights": stored_table(tiny_dir, "model_weights")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="session")
def outcomes():
    return {}


@pytest.fixture
def side_by_side(request, outcomes):
    """Return a runner that evaluates ``check(job)`` for a test parametrized by ``job``.

    Query planning dominates the runtime on small data, so the first case runs all selected cases
    concurrently and caches their futures. Each case still reports its own result or failure.
    """

    def run(check, job):
        if request.function not in outcomes:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                jobs = [case.callspec.params["job"] for case in cases]
                outcomes[request.function] = {
                    case_job: pool.submit(check, case_job) for case_job in jobs
                }
        return outcomes[request.function][job].result()

    return run
