"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import SparkSession

from loadstone.session import configure_session
from loadstone.sources.warehouse import Warehouse
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.results import found, running_queries
from tests.support.rows import get_sample_dir

__all__ = ["found", "running_queries"]

# Spark returns timestamps to Python in the process's local time zone.
os.environ["TZ"] = "UTC"
time.tzset()

EDGE_CASE_TABLE_SET = "awkward"
# Directories under TEST_DATA_DIR. `awkward` or `awkward-SEED` selects generated edge-case tables.
TABLE_SETS = os.environ.get("TEST_TABLE_SETS", f"sf0.01,{EDGE_CASE_TABLE_SET}").split(
    ","
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # The inputs are tiny, so JVM startup time matters more than JIT optimisation.
    java_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{java_options} -Dderby.system.home={temp_dir}",
        )
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(temp_dir / "tables"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure_session(session)


@pytest.fixture(scope="session", params=TABLE_SETS)
def data_dir(request, tmp_path_factory) -> str:
    name, _, seed = request.param.partition("-")
    if name != EDGE_CASE_TABLE_SET:
        return get_sample_dir(request.param)
    tables_dir = tmp_path_factory.mktemp(EDGE_CASE_TABLE_SET)
    write_edge_case_tables(tables_dir, int(seed or 0))
    return str(tables_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate large inputs: more shuffle partitions, no coalescing and no automatic broadcasts."""
    overrides = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)
