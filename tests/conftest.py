import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tandemhours.operators.interval_join import HOT_KEY_SPANS_SETTING
from tandemhours.operators.ordered import HOT_GROUP_ROWS_SETTING
from tandemhours.session import build_session, settings
from tests.odd_tables import write_edge_case_tables

# These thresholds are low enough that even small tables have both regular and hot keys.
LOW_SKEW_THRESHOLDS = {HOT_KEY_SPANS_SETTING: "40", HOT_GROUP_ROWS_SETTING: "12"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a session in a time zone with DST, which must not affect any result."""
    session = build_session(
        "tandemhours tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.log.level": "ERROR",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Provide small edge-case tables with many nulls, ties, duplicates and invalid values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture
def hot_keys(spark) -> Iterator[None]:
    with settings(spark, LOW_SKEW_THRESHOLDS):
        yield


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Mount ``tmp_path`` at a ViewFS URI that only the Hadoop FileSystem API can open."""
    mount_table = uuid.uuid4().hex
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./folder"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/folder"


@pytest.fixture
def spilling_sorts(spark) -> Iterator[None]:
    """Force small sorts to spill to disk as large ones do, which reorders rows with equal keys."""
    spill_threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    executor_conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    executor_conf.set(spill_threshold_key, "20000")
    yield
    executor_conf.remove(spill_threshold_key)
