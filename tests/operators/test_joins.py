"""Tests that a summary table is broadcast only when its measured size is within the broadcast threshold."""

import pytest

from quotewell.operators.joins import join_summary, salted_join
from quotewell.settings import BROADCAST_BYTES, TASK_ROWS
from tests.builders import make_df
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def sides(spark):
    fact_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 'hot', nullif(string(id % 5), '4')) AS coin_name", "id"
    )
    return fact_df, make_df(
        spark, [("hot", 1), ("0", 2), ("absent", 3)], "coin_name string, figure int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_summary_uses_salted_join_and_matches_regular_join(sides, configure, how):
    configure(BROADCAST_BYTES.key, 10)
    configure(TASK_ROWS.key, 40)
    fact_df, summary_df = sides
    joined_df = join_summary(fact_df, summary_df, how=how)
    assert "SortMergeJoin [coin_name" in get_physical_plan(
        joined_df
    ) and "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, fact_df.join(summary_df, "coin_name", how))


def test_salted_join_spreads_hot_key_across_all_partitions(sides, configure):
    configure(TASK_ROWS.key, 1000)
    configure("spark.sql.adaptive.enabled", False)
    joined_df = salted_join(*sides, ["coin_name"], "inner", fan_out=100).selectExpr(
        "coin_name", "spark_partition_id()"
    )
    assert (
        len(
            {
                partition_id
                for coin, partition_id in joined_df.collect()
                if coin == "hot"
            }
        )
        == 4
    )


def test_small_summary_join_avoids_shuffle(sides):
    joined_df = join_summary(*sides)
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, sides[0].join(sides[1], "coin_name"))
