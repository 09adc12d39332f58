import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallylake.operators.ordered import MAX_UNSLICED_ROWS_KEY
from tallylake.session import build_session
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def cut_small_groups(spark):
    """Lower the group size threshold so that even small groups are split across tasks."""
    with settings(
        spark, {MAX_UNSLICED_ROWS_KEY: "6", "spark.sql.shuffle.partitions": "32"}
    ):
        yield


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of each ``DataFrameWriter.parquet`` call in the test, in order."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans
