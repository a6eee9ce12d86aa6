from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import write_source
from wattledger.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a Spark config setter and restore the original values after the test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def sliced(configure: Callable[[str, object], None]) -> None:
    """Lower the minimum slice size so that even small inputs are sliced."""
    configure("spark.wattledger.min_slice_rows", 1)


@pytest.fixture(params=["whole", "sliced"])
def whole_and_sliced(request: pytest.FixtureRequest) -> None:
    if request.param == "sliced":
        request.getfixturevalue("sliced")


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with the sample tables.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_source(sample_tables: Path) -> str:
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="session")
def fleet_source(sample_tables: Path) -> str:
    """Return the path to a sample dataset with enough plants for model evaluation."""
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(odd_tables.generate_tables(), []),
    )


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")
