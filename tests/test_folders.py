import os

import pytest

from gaugeloom.operators.keyed import assign_surrogate_ids
from gaugeloom.session import output_folder, shared_folder
from gaugeloom.sources.folders import Folder
from tests.support import rows


def test_publish_is_atomic_and_does_not_overwrite(spark, tmp_path):
    target = Folder(spark, str(tmp_path / "table"))

    def write_then_fail(staging):
        spark.range(3).write.parquet(staging.path)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        target.publish(write_then_fail)
    assert os.listdir(tmp_path) == []
    assert target.write_once(spark.range(2)).count() == 2
    assert target.write_once(spark.range(9)).count() == 2


def test_append_new_skips_existing_keys_including_null(spark, out):
    table = Folder(spark, out)
    schema = "key int, value string"
    assert rows(table.read(schema)) == []
    table.append_new(spark.createDataFrame([(1, "a"), (None, "b")], schema), ["key"])
    table.append_new(
        spark.createDataFrame([(1, "x"), (None, "y"), (2, "c")], schema), ["key"]
    )
    assert rows(table.read(schema)) == [(None, "b"), (1, "a"), (2, "c")]


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    first, second = (
        rows(
            assign_surrogate_ids(
                spark.range(0, 70_000, 1, n_partitions), ["id"], "number", after=5
            )
        )
        for n_partitions in (1, 7)
    )
    assert first == second
    assert (
        len({row_id for _, row_id in first}) == 70_000
        and min(row_id for _, row_id in first) > 5
    )


def test_scratch_space_uses_configured_shared_folder(spark):
    assert spark.conf.get("spark.checkpoint.dir") in shared_folder(spark).path
    assert output_folder(spark, None, "a").path != output_folder(spark, None, "a").path
