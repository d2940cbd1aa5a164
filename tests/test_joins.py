"""Tests that salted joins match regular joins and still allow AQE to split skewed partitions."""

import pytest

from tests.comparing import assert_same_rows
from wattyard.operators.joins import salted_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    df = spark.range(300).selectExpr(
        "nullif(if(id % 3 = 0, 2, id % 20), 5) as key", "id as seq"
    )
    lookup_df = spark.range(10).selectExpr("nullif(id, 0) as key", "-id as value")
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how, spread_by=["seq"]),
        df.join(lookup_df, "key", how),
    )


def test_aqe_splits_skewed_partitions_after_salting(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    skewed_df = session.range(600_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id % 5000, 0) as key", "xxhash64(id) seq"
    )
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "inner", spread_by=["seq"]
    )
    total_df = joined_df.selectExpr("sum(seq % count)")
    total_df.collect()
    total_df.explain()
    assert "skew=true" in capsys.readouterr().out
