import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.support import write_inputs
from tillhouse.runtime import build_session, create_small_dataframe
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tillhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a zone with DST to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture
def frame(spark):
    return lambda rows, schema: create_small_dataframe(spark, list(rows), schema)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(setting):
    """Disable AQE partition coalescing so small inputs span multiple tasks, as large ones do."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
