from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from riskline.session import build_session
from riskline.sources.scratch import Scratch
from tests.support import FORCE_SPLIT_SETTINGS, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Tests plan many small queries, so the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("riskline tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def splitting(spark: SparkSession) -> SparkSession:
    """Return a session that forces the code paths for large, skewed inputs, even on small test data."""
    return create_session(spark, FORCE_SPLIT_SETTINGS)


@pytest.fixture(params=["whole", "split"])
def either(
    request: pytest.FixtureRequest, spark: SparkSession, splitting: SparkSession
) -> SparkSession:
    """Parametrize a test over the default and forced-split sessions."""
    return spark if request.param == "whole" else splitting


@pytest.fixture
def scratch(spark: SparkSession) -> Iterator[Scratch]:
    with Scratch(spark) as scratch_dir:
        yield scratch_dir
