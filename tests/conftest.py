from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.joins import BROADCAST_LIMIT_KEY
from rollbook.outputs.workspace import Workspace
from rollbook.session import build_session
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # Skip the optimising JIT compiler: its overhead does not pay off for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture
def workspace(spark: SparkSession, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure) -> None:
    """Disable broadcast joins and partition coalescing so that small tables exercise the large-table code paths."""
    configure(BROADCAST_LIMIT_KEY, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 3)


@pytest.fixture
def plans(spark: SparkSession, configure, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every write, collect, count and isEmpty call during the test."""
    captured_plans = []
    df_class = type(spark.range(0))
    configure("spark.sql.maxMetadataStringLength", 1000)

    def capture_plan(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    for name in ("collect", "count", "isEmpty"):
        monkeypatch.setattr(df_class, name, capture_plan(getattr(df_class, name)))
    return captured_plans


@pytest.fixture
def rows_given_to(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[object, str], list[int]]:
    """Return a helper that spies on a module's function and records the row count of each call's first argument."""

    def spy(module: object, name: str) -> list[int]:
        row_counts = []
        original_func = getattr(module, name)

        def wrapper(df: DataFrame, *args: object):
            row_counts.append(df.count())
            return original_func(df, *args)

        monkeypatch.setattr(module, name, wrapper)
        return row_counts

    return spy
