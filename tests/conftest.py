import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import make_edge_case_tables
from tests.support import write_input_tables, setting
from tickloom.operators.segments import SEGMENT_ROWS_SETTING
from tickloom.session import build_session
from tickloom.sources.folders import Folder


@pytest.fixture(scope="session")
def spark():
    """Provide a local SparkSession in a non-UTC time zone, since results must not depend on the zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tickloom tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def tiny_segments(spark):
    """Reduce the segment size so that even short series are split and window frames span several segments."""
    with setting(spark, SEGMENT_ROWS_SETTING, 12):
        yield


@pytest.fixture
def data_dir(tmp_path) -> Path:
    return tmp_path / "data"


@pytest.fixture
def crash(monkeypatch):
    """Return a job runner that injects a failure right after the `nth` commit to a path containing `after`."""
    original_rename = Folder.rename

    def run_with_failure(job, after="", nth=1):
        matching_commits = []

        def rename_then_fail(source, target):
            original_rename(source, target)
            if after in target.path:
                matching_commits.append(target)
                if len(matching_commits) >= nth:
                    raise OSError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            (StreamingQueryException, OSError), match="made-up crash"
        ):
            patch.setattr(Folder, "rename", rename_then_fail)
            job()

    return run_with_failure
