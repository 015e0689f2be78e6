from __future__ import annotations

import os
from contextlib import ExitStack

import pyarrow.parquet as pq
import pytest

from farelake import Lake, build_session
from farelake.session import session_setting
from farelake.sources.dataset import DATASET_TABLES
from tests.odd_rows import write_edge_case_dataset
from tests.rows import create_arrow_table


def dataset_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Tests run thousands of tiny jobs whose runtime is dominated by compiling generated code.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This zone has a DST gap at 02:00-03:00 on 2022-03-13, which must not affect wall-clock timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: [
            stack.enter_context(session_setting(spark, *setting))
            for setting in settings.items()
        ]


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path of a dataset large enough to measure the accuracy of estimates and models."""
    return dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return the path of a copy of the smallest dataset with edge-case rows added to every table."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(dataset_dir("sf0.001"), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return the path of a dataset whose tables are all empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name, columns in DATASET_TABLES.items():
        pq.write_table(create_arrow_table(columns, []), data_dir / f"{name}.parquet")
    return str(data_dir)
