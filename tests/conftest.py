"""Shared fixtures: a Spark session and small test extracts."""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from starmart.loads.quarantine import REJECTED_SALES
from starmart.loads.rebuild import rebuild_warehouse
from starmart.model import FACT_SALES
from starmart.session import build_session
from starmart.storage import buckets
from starmart.storage.store import Manifest, Store
from tests.awkward import ExtractGenerator
from tests.support import broadcast_limit, write_extracts
from tests.tiny import TINY_EXTRACTS


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # The suite runs thousands of tiny jobs, for which the optimising JIT compiler costs more than it saves.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        8, {"spark.driver.memory": "6g", "spark.driver.extraJavaOptions": java_options}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins, as if every unbounded table exceeded the broadcast threshold."""
    with broadcast_limit(spark, -1):
        yield


@pytest.fixture
def in_buckets(no_broadcast: None, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Force the bucketing used for large tables. Return a list that records each bucketed write's first key."""
    bucket_keys = []
    original_bucket_by = DataFrameWriter.bucketBy

    def spy_bucket_by(
        writer: DataFrameWriter, num_buckets: int, *columns: str
    ) -> DataFrameWriter:
        bucket_keys.append(columns[0])
        return original_bucket_by(writer, num_buckets, *columns)

    monkeypatch.setattr(buckets, "MIN_BUCKETED_ROWS", 1)
    monkeypatch.setattr(DataFrameWriter, "bucketBy", spy_bucket_by)
    return bucket_keys


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request: pytest.FixtureRequest) -> None:
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that shuffles keep all their partitions, as on large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to realistic extracts with about 40,000 sales lines."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **ExtractGenerator(seed=1).extracts()
    )


@pytest.fixture(scope="session")
def tiny(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(tmp_path_factory.mktemp("tiny"), **TINY_EXTRACTS)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def warehouse(
    spark: SparkSession, awkward: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Build a warehouse from the edge-case extracts and return its root. Tests must copy it before modifying it."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    rebuild_warehouse(spark, awkward, root)
    return root


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "root")


@pytest.fixture
def dimensions(spark: SparkSession, warehouse: str, root: str) -> Store:
    """Return a copy of the warehouse with its dimensions and cost history, but no sales."""
    store = Store(
        spark,
        shutil.copytree(
            warehouse, root, ignore=shutil.ignore_patterns(FACT_SALES.name)
        ),
    )
    tables = store.manifest().tables
    del tables[FACT_SALES.path], tables[REJECTED_SALES.path]
    store.start_over(Manifest(tables))
    return store
