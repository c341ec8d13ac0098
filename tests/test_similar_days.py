import numpy as np
import pandas as pd
from gaugeloom.sources.folders import Folder, WorkingTable
from tests.support import rows


def test_working_table_deletes_only_its_previous_version(spark, tmp_path):
    table, other_table = (WorkingTable(Folder(spark, str(tmp_path))) for _ in range(2))
    other_df = other_table.store(spark.range(1))
    first_df = table.store(spark.range(2))
    second_df = table.store(first_df.selectExpr("id + 5 AS id"))
    assert (rows(other_df), rows(second_df), len(list(tmp_path.iterdir()))) == (
        [(0,)],
        [(5,), (6,)],
        2,
    )
