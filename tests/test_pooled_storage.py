"""Tests that pooled forest tuning retains intermediate tables and shuffle files for only one step at a time."""

from pathlib import Path
from time import monotonic, sleep

import numpy as np
import pandas as pd
import pytest
from gaugeloom.session import session_with_shuffle_cleanup
from tests.support import day, rows


@pytest.fixture
def days(spark):
    (a, b), row_id = np.random.default_rng(5).random((2, 900)), np.arange(900)
    columns = {
        "station_id": row_id % 10,
        "measured_on": list(map(day, row_id // 10)),
        "fold": row_id % 2,
    }
    return spark.createDataFrame(
        pd.DataFrame(
            columns | {"a": a, "b": b, "level_diff": np.sin(9 * a) * (b > 0.3)}
        )
    )


def test_cleanup_session_inherits_config_and_removes_shuffle_files(spark, out):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    cleanup_session = session_with_shuffle_cleanup(spark)
    shuffled = cleanup_session.range(1000).repartition(3, "id")
    shuffled.write.parquet(out)
    deadline = monotonic() + 20
    while list_shuffle_files() - files_before and monotonic() < deadline:
        sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert cleanup_session.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
