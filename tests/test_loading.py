import pytest
from gaugeloom.sources.station_csv import parse_station_files
from tests.support import rows


def read_problem_rows(spark, path, *columns):
    return rows(
        spark.read.parquet(path).selectExpr(
            "substring_index(file_path, '/', -1)", *columns, "problem"
        )
    )


def test_large_file_is_parsed_in_parallel_and_preserves_line_numbers(spark):
    text = "Datum;nivo\n" + "".join(
        f"1.1.2010;{line_no}\n" for line_no in range(2, 100_002)
    )
    files = spark.createDataFrame(
        [("water/raw/ground/1/5.csv", 1, text)], ["file_path", "file_id", "file_text"]
    )
    parsed = parse_station_files(files).selectExpr("*", "spark_partition_id() AS task")
    summary = parsed.selectExpr(
        "count(*)", "count_if(line_no = altitude)", "count(DISTINCT task) > 1"
    )
    assert rows(summary) == [(100_000, 100_000, True)]
