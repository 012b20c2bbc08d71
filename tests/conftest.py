import os
from pathlib import Path

import pytest

from duebook import settings
from duebook.session import build_session
from duebook.sinks.folder import OutputFolder
from tests.support import NEXT_SALT, RUN_DATE, SALT


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        master="local[*]",
        overrides={
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "2m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Lima",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def environment():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(settings.RUN_DATE_ENV_VAR, RUN_DATE.isoformat())
        patch.setenv(settings.SALT_ENV_VAR, SALT)
        patch.setenv(settings.NEXT_SALT_ENV_VAR, NEXT_SALT)
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def out(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "out"))
