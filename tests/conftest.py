import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from casemart.session import build_session
from tests import samples

pytest.register_assert_rewrite("tests.comparing")

# The tests run many short jobs, for which the optimising JIT compiler costs more than it saves.
_JAVA_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:TieredStopAtLevel=1",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(_JAVA_OPTIONS),
    }
    return build_session("casemart-tests", settings)


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a data directory whose tables contain edge-case values."""
    return samples.write_data_folder(
        tmp_path_factory.mktemp("odd"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"))
