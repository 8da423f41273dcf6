"""Shared fixtures for the Spark session, datasets and warehouses."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import generate_edge_case_tables
from tests.shop import FIRST_BATCH, SECOND_BATCH, load_to_bronze
from tests.support import write_dataset
from tillhouse.jobs.silver import load_batch
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[8,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(spark, data_root, tmp_path_factory) -> dict[str, str]:
    """Return dataset directories by name: a realistic sample, an edge-case dataset and an empty dataset."""
    return {
        "sample": str(data_root / "sf0.001"),
        "odd": write_dataset(
            spark, tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ).folder,
        "empty": write_dataset(spark, tmp_path_factory.mktemp("empty")).folder,
    }


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(request, datasets) -> str:
    """Parametrize a test over every dataset directory."""
    return datasets[request.param]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse at a path that requires quoting."""
    return Warehouse(spark, str(tmp_path / "the shop's lake"))


@pytest.fixture(scope="session")
def stocked_shop(spark, tmp_path_factory) -> Warehouse:
    """Build the template warehouse that ``shop`` copies, once per session."""
    template = Warehouse(spark, str(tmp_path_factory.mktemp("shop")))
    load_to_bronze(template, FIRST_BATCH, "b1", day=1)
    load_to_bronze(template, SECOND_BATCH, "b2", day=2)
    load_batch(template, "b1")
    return template


@pytest.fixture
def shop(stocked_shop, warehouse) -> Warehouse:
    """Return a warehouse with batches b1 and b2 loaded into bronze, and only b1 loaded into silver."""
    shutil.copytree(stocked_shop.root, warehouse.root)
    return warehouse
