import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from hourbook.session import build_session
from tests.awkward_firm import write_edge_case_firm

pytest.register_assert_rewrite("tests.support")

# Each Hypothesis example runs a Spark job, so use a few examples that each cover many cases.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries failed tasks once, to mimic a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -Xmn1g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Provide a function that overrides Spark config for the duration of the test."""
    original_conf = {}

    def configure(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield configure
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configured):
    """Disable AQE partition coalescing so small shuffles use several tasks, as large ones do."""
    configured({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_firm(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
