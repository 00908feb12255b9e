"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from racklake.session import build_local_session
from tests.awkward_tables import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone (half-hour offset, DST) must never affect results."""
    conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_local_session("racklake-tests", 8, conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: the supplied scale factors, edge cases and empty tables."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{scale: str(data_root / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sf0.01", "awkward", "empty"])
def data_dir(request, data_dirs) -> str:
    """Parametrize a test over the data directories used to validate every query."""
    return data_dirs[request.param]


@pytest.fixture(scope="session")
def workers(spark):
    """Yield a thread pool and a mapping from test item to its submitted future."""
    # Otherwise the first stream with a Python sink would start the server, which is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    pool = ThreadPoolExecutor(max_workers=4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, spark, workers):
    """Return a runner that submits ``job(session, **params)`` per case and returns this case's result.

    Small datasets leave most cores idle, so slow tests run the Spark jobs of several cases concurrently.
    """
    pool, futures = workers

    def run_concurrently(job):
        for item in request.session.items:
            if item.function is request.function and item not in futures:
                futures[item] = pool.submit(
                    job, spark.newSession(), **item.callspec.params
                )
        return futures[request.node].result()

    return run_concurrently
