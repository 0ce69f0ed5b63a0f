"""Test that salted joins and group totals match unsalted results and spread hot keys over tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, spark_partition_id

from packcast.operators.skew import salted_join, with_group_totals
from packcast.runtime import create_local_df, session_settings
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    key_expr = "case when id % 2 = 0 then 0 when id % 7 > 0 then id % 40 end as key"
    return spark.range(2000).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_rows = [(0, "a"), (0, "b"), (3, "c"), (99, "d"), (None, "e")]
    lookup_df = create_local_df(spark, lookup_rows, "key bigint, value string")
    expected_df = rows.join(lookup_df, "key", how)
    assert collect_sorted_rows(
        salted_join(rows, lookup_df, ["key"], "id", how)
    ) == collect_sorted_rows(expected_df)


def test_group_totals_match_window_aggregation(rows):
    totals_df = with_group_totals(rows, "key", "id", col("size") > 42, size=count("*"))
    windowed_df = rows.withColumn("size", count("*").over(Window.partitionBy("key")))
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        windowed_df.where("key is not null and size > 42")
    )


def test_hot_key_is_distributed_across_partitions(spark, rows):
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, shuffle_join_conf):
        hot_key_df = with_group_totals(rows, "key", "id", size=count("*")).where(
            "key = 0"
        )
        partition_counts = [
            row[1] for row in hot_key_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_counts) == 1000 and max(partition_counts) < 300
