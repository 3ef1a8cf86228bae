import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from presstally import build_session
from presstally.sinks.outputs import Outputs
from tests.plan_checks import find_plan_violations


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def only_scalable_writes(monkeypatch):
    """Validate the query plan of every DataFrame written, including intermediate results."""
    original_write = DataFrame.write.fget

    def write_with_plan_check(df: DataFrame):
        assert not find_plan_violations(df)
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(write_with_plan_check))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "out"))
