import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from tallymill.jobs.sandbox import empty_sandbox
from tallymill.session import build_session

pytest.register_assert_rewrite("tests.support")

# Each Hypothesis example runs a Spark job, so use a few examples with many values each and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=8,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a time zone that observes DST, to expose time-zone-dependent behavior."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def session(spark):
    """An isolated session with its own views and an empty database."""
    return empty_sandbox(spark)


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    """A folder of input tables. The optional `odd` dataset has extra nulls and duplicates."""
    folder = Path(os.environ["TEST_DATA_DIR"]) / request.param
    if request.param == "odd" and not folder.exists():
        pytest.skip("there are no odd tables")
    return str(folder)


@pytest.fixture
def small_data_dir():
    """The folder of input tables at the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
