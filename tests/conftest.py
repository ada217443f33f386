import itertools
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import generate_edge_case_tables
from tests.support import INPUTS, add_parquet_file
from vitalpanel.session import build_session
from vitalpanel.sources import folders

# Each example runs a Spark job, so use a few large examples and disable the deadline.
hypothesis.settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "5000",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(tables_root: str) -> str:
    return f"{tables_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(tables_root: str) -> str:
    return f"{tables_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(
    tmp_path_factory: pytest.TempPathFactory, awkward: dict[str, list[dict]]
) -> str:
    input_dir = tmp_path_factory.mktemp("awkward")
    for source in INPUTS:
        add_parquet_file(input_dir, source, awkward[source.name][::2])
        add_parquet_file(input_dir, source, awkward[source.name][1::2])
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    input_dir = tmp_path_factory.mktemp("empty")
    for source in INPUTS:
        add_parquet_file(input_dir, source, [])
    return str(input_dir)


@pytest.fixture
def data_dir(tmp_path: Path) -> str:
    """Return a directory path for input data written by the test."""
    return str(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stop_at_commit(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a context manager that fails a job at a table's commit once ``after`` have succeeded.

    The data files are already written at that point. If ``committed`` is true, the failure is
    injected just after the commit instead.
    """
    original_commit = folders.make_empty_file

    @contextmanager
    def inject_failure(
        table: str, after: int = 0, committed: bool = False
    ) -> Iterator[None]:
        commit_counter = itertools.count()

        def commit_or_fail(spark: SparkSession, marker: str) -> None:
            should_fail = (
                Path(marker).parents[1].name == table and next(commit_counter) >= after
            )
            if committed or not should_fail:
                original_commit(spark, marker)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(folders, "make_empty_file", commit_or_fail)
            yield

    return inject_failure
