from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from crowdtally.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="crowdtally-test-")
    session = build_session(
        app_name="crowdtally-tests", master="local[4]", shuffle_partitions=4,
        driver_memory="8g",
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="crowdtally-scratch-")


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def table_dir(request):
    return data_dir(request.param)
