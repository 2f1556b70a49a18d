from __future__ import annotations

import os

import pytest

from stridelake.session import build_session, configured
from stridelake.sources.lake import Lake
from tests import small_study, tables
from tests.cluster import NO_BROADCAST_CONF, lower_hot_key_thresholds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "2g",
        # Thousands of tiny jobs gain nothing from the optimising JIT compiler or from large memory pages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -Xmn300m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so use one far from UTC with a DST transition mid-study.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[4]", spark_conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def study_dir(tmp_path_factory) -> str:
    return tables.write_tables(tmp_path_factory.mktemp("study"), **small_study.TABLES)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and lower the hot key thresholds so joins use their large-data code paths."""
    with lower_hot_key_thresholds(), configured(spark, NO_BROADCAST_CONF):
        yield
