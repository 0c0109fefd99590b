import gc
import os

import pytest

from cohortlens import get_session
from tests.support import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run many tiny jobs, so JVM startup time matters more than peak throughput.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    # Streaming callbacks and Hypothesis's GC hook keep modules alive at exit, which DuckDB reports as a leak.
    session.sparkContext._gateway.gateway_property.pool.clear()
    gc.callbacks.clear()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small inputs span all shuffle partitions, as large inputs would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def shared_trial() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01/", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_trial(tmp_path_factory) -> str:
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("odd-trial"), made_up.odd_trial()
    )


@pytest.fixture(scope="session")
def tiny_trial(tmp_path_factory) -> str:
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("tiny-trial"), made_up.TINY_TRIAL
    )
