"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from burnish.schema import create_small_dataframe
from burnish.session import get_session
from tests import datasets


def _get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A zone with daylight saving and a half-hour offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a small DataFrame from a DDL string and rows. Non-tuples become single-column rows."""
    return lambda ddl, *rows: create_small_dataframe(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], ddl
    )


@pytest.fixture(scope="session")
def sample_dir():
    return str(_get_test_data_dir("sf0.01"))


@pytest.fixture(scope="session", params=["sample", "awkward", "sparse", "empty"])
def variant(request):
    return request.param


@pytest.fixture(scope="session")
def data_dir(variant, sample_dir, tmp_path_factory):
    """Return the directory of the sample tables or of one of three small generated variants."""
    if variant == "sample":
        return sample_dir
    tables = datasets.read(_get_test_data_dir("sf0.001"))
    return datasets.write(
        getattr(datasets, variant)(tables), tmp_path_factory.mktemp(variant)
    )


@pytest.fixture(scope="session")
def running_queries(request, spark, variant, data_dir):
    """Run the selected tests' queries for this variant concurrently, since a single query leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    queries = dict.fromkeys(
        params["query"] for params in selected_params if params["variant"] == variant
    )
    with ThreadPoolExecutor(5) as pool:
        yield {query: pool.submit(query, spark, data_dir) for query in queries}


@pytest.fixture
def result(running_queries, query):
    """Return the result of the test's `query` for the current data directory."""
    return running_queries[query].result()
