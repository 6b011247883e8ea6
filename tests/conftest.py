from __future__ import annotations

import datetime as dt
import os

import pytest

from tablelog.session import build_session
from tablelog.sources.records import RECORD_SCHEMA

BASE_TS = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        app_name="tablelog-tests",
        shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def ts_at(seq: int) -> dt.datetime:
    return BASE_TS + dt.timedelta(seconds=seq)


def records(spark, rows, partition: int = 0):
    """Topic records from ``(seq, key, value)`` tuples: offset = seq, ts = seq seconds."""
    data = [(partition, seq, ts_at(seq), key, value) for seq, key, value in rows]
    return spark.createDataFrame(data, RECORD_SCHEMA)
