import os

import pytest

from tagstream.session import build_session, configure, settings
from tests.plant import LOW_THRESHOLD_SETTINGS, write_edge_case_plant


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    spark = build_session(
        "local[8]",
        config={
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.default.parallelism": "4",
            # Hundreds of distinct query plans exceed the JVM's default code cache size.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            # Limit Spark UI history, which is unused in tests and slows down every job.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.ui.retainedJobs": "20",
            "spark.ui.retainedStages": "20",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    return configure(session, "UTC")


@pytest.fixture
def tight_limits(spark):
    with settings(spark, LOW_THRESHOLD_SETTINGS):
        yield


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request):
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_plant(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_plant(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_plant(tmp_path_factory):
    return write_edge_case_plant(tmp_path_factory.mktemp("odd_plant"), seed=1)
