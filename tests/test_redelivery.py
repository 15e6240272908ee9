"""Tests for deduplicating redelivered lines: many small files, one large file and one hot key."""

import pytest
from pyspark.sql.functions import spark_partition_id

from gradewood.operators import redelivery
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def lines(spark):
    return spark.range(60_000, numPartitions=3).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN -2 ELSE id % 1001 END AS file",
        "CASE id % 3 WHEN 0 THEN 1 + id % 45000 WHEN 1 THEN 7 ELSE 1 + id % 4 END AS line_no",
        "concat(file, ':', line_no) AS line_text",
    )


def test_removes_duplicates_and_spreads_large_file_across_partitions(spark, lines):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        deduplicated_df = redelivery.deduplicate_lines(lines)
        rows = collect_sorted_rows(
            deduplicated_df.withColumn("task", spark_partition_id())
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [row[:3] for row in rows] == collect_sorted_rows(lines.distinct())
    assert len({partition_id for file, *_, partition_id in rows if file == -1}) == 4
    assert len({partition_id for file, *_, partition_id in rows if file == 5}) == 1


@pytest.mark.parametrize("shuffled", [False, True])
def test_get_file_lines_matches_inner_join_on_distinct_lines(
    spark, request, lines, shuffled
):
    if shuffled:
        request.getfixturevalue("as_if_huge")
    files_df = spark.range(-2, 500).selectExpr(
        "id AS file", "nullif(id % 3, 0) AS detail"
    )
    columns = "file", "detail", "line_no", "line_text"
    expected = collect_sorted_rows(lines.distinct().join(files_df, "file"), *columns)
    assert (
        collect_sorted_rows(
            redelivery.get_file_lines(files_df, lines, "file"), *columns
        )
        == expected
    )


def test_bitmask_counts_match_distinct_line_counts(lines):
    counts_df = redelivery.count_lines(lines, ["file"]).groupBy("file").sum("n_lines")
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        lines.distinct().groupBy("file").count()
    )
