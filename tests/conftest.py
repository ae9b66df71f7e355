import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.building import write_tables
from trailmill import settings
from trailmill.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            # Use a time zone with DST, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


def data_folder(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def checkpoint_plans(monkeypatch):
    """Provide a function that patches a module's ``materialize`` and returns a list capturing each executed plan."""

    def capture_plans(module):
        plans = []
        original_materialize = module.materialize

        def materialize_spy(df):
            result = original_materialize(df)
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return result

        monkeypatch.setattr(module, "materialize", materialize_spy)
        return plans

    return capture_plans


@pytest.fixture
def tight_limits(spark):
    """Lower the size thresholds so small tables exercise the query plans intended for very large ones."""
    limits = {
        settings.MAX_GROUP_ROWS: 32,
        settings.MAX_ROWS_PER_KEY: 3,
        settings.MAX_TASK_EDGES: 4,
        settings.MAX_BROADCAST_ROWS: 0,
        settings.MAX_BROADCAST_SITES: 0,
        settings.MAX_STATE_POINTS: 8,
        settings.MAX_WHOLE_FILE_BYTES: 400,
        settings.MAX_PAGE_NAMES: 2,
    }
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    }
    with session_settings(
        spark, {limit.key: value for limit, value in limits.items()} | spark_conf
    ):
        yield
