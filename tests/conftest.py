from __future__ import annotations

import os
from pathlib import Path

import pytest

from mailsift.operators.joins import BROADCAST_BYTES_CONF
from mailsift.session import CHECKPOINT_DIR_KEY, build_session
from tests import corpora


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # Results must not depend on the time zone, so use one with a large UTC offset and daylight saving time.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_broadcasts(set_conf):
    """Set a very low broadcast threshold so operators use the code paths they would at scale."""
    set_conf(BROADCAST_BYTES_CONF, "400")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_tables():
    return corpora.messy()


@pytest.fixture(scope="session")
def messy_data(messy_tables, tmp_path_factory) -> str:
    return corpora.write_tables(messy_tables, tmp_path_factory.mktemp("messy"))
