import random
import re
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from orthoweave.operators import hot_keys
from orthoweave.operators.groups import with_group_aggregates
from orthoweave.operators.hot_keys import (
    find_hot_keys,
    find_hot_keys_by_group,
    with_duplicate_index,
)
from orthoweave.operators.joins import JoinSide, many_side, one_side, skew_join
from orthoweave.operators.rollups import deduplicate_with_set, collect_sets_via_bridge
from orthoweave.operators.star import StarJoin
from orthoweave.plans.wide import gene_records
from orthoweave.runtime.session import session_settings
from orthoweave.sources import Sources
from tests.comparison import assert_same_rows

NUM_ROWS = 24_000
NUM_PARTITIONS = 16


@pytest.fixture
def spread_wide(spark, at_scale):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(NUM_PARTITIONS)}):
        yield


def create_skewed_df(spark, hot_value="7"):
    """Create a DataFrame in which a third of the rows share one key."""
    return spark.range(NUM_ROWS).selectExpr(
        "id", f"if(id % 3 = 0, {hot_value}, id + 100) AS key"
    )


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def nested_loop_join(left, right, how):
    matched = [a + b for a in left for b in right if a[1] is not None and a[1] == b[1]]
    left_only = [a + (None, None) for a in left if all(row[:2] != a for row in matched)]
    right_only = [
        (None, None) + b for b in right if all(row[2:] != b for row in matched)
    ]
    return {
        "inner": matched,
        "left": matched + left_only,
        "full": matched + left_only + right_only,
    }[how]


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@pytest.mark.parametrize(
    ("left_hot", "right_hot"),
    [
        ({}, {}),
        ({1: 8, 2: 2, 3: 4, 9: 4}, {}),
        ({1: 4, 2: 64, 3: 2}, {1: 2, 2: 4, 3: 64, 9: 2}),
    ],
    ids=["plain", "one side salted", "both sides salted"],
)
def test_skew_join_matches_plain_join_for_any_hot_keys(
    spark, at_scale, how, left_hot, right_hot
):
    # Key 1 is on both sides, 2 only on the left, 3 only on the right and 9 on neither.
    choice = random.Random(0).choice
    left = [(row_id, choice([1, 1, 2, 4, 5, None])) for row_id in range(40)]
    right = [(row_id, choice([1, 3, 3, 4, 6, None])) for row_id in range(30)]
    joined_df = skew_join(
        JoinSide(
            spark.createDataFrame(left, "a long, a_key long"), "a_key", ("a",), left_hot
        ),
        JoinSide(
            spark.createDataFrame(right, "b long, b_key long"),
            "b_key",
            ("b",),
            right_hot,
        ),
        how,
    )
    assert_same_rows(joined_df, nested_loop_join(left, right, how))


def test_salted_null_key_does_not_match_colliding_id(spark, at_scale):
    left_df = spark.range(5).selectExpr("id AS a", "bigint(NULL) AS a_key")
    right_df = spark.range(5).selectExpr("bigint(hash(id)) AS b_key")
    joined_df = skew_join(
        many_side(left_df, "a_key", ["a"]), one_side(right_df, "b_key")
    )
    assert_same_rows(joined_df, [(row_id, None, None) for row_id in range(5)])


def test_full_join_coalesces_shared_key_column(spark):
    left_df = spark.createDataFrame([("x", 1), ("y", 2)], "key string, a int")
    right_df = spark.createDataFrame([("y", 3), ("z", 4)], "key string, b int")
    joined_df = skew_join(one_side(left_df, "key"), one_side(right_df, "key"), "full")
    assert_same_rows(joined_df, [("x", 1, None), ("y", 2, 3), ("z", None, 4)])


def test_rejects_unknown_join_type(spark):
    side = one_side(spark.range(1), "id")
    with pytest.raises(ValueError, match="join type"):
        skew_join(side, side, "sideways")


def test_small_lookup_prefilters_large_table_with_broadcast_semi_join(spark, capsys):
    lookup_df = spark.range(4).selectExpr(
        "id AS line", "array(7L, 101L, -1L, NULL)[id] AS wanted"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = skew_join(
            many_side(lookup_df, "wanted", ["line"]),
            many_side(create_skewed_df(spark), "key", ["id"]),
        )
        joined_df.explain()
        counts_df = joined_df.groupBy("line").agg(count("*"), count("id"))
        assert_same_rows(
            counts_df,
            [(0, NUM_ROWS // 3, NUM_ROWS // 3), (1, 1, 1), (2, 1, 0), (3, 1, 0)],
        )
    assert re.search(r"BroadcastHashJoin .* LeftSemi", capsys.readouterr().out)


def test_find_hot_keys_returns_only_skewed_non_null_keys(spark, spread_wide):
    assert list(find_hot_keys(create_skewed_df(spark), "key")) == [7]
    assert find_hot_keys(create_skewed_df(spark, "NULL"), "key") == {}


def test_find_hot_keys_ignores_duplicates_with_distinct_on(spark, spread_wide):
    df = create_skewed_df(spark).withColumn("kind", col("id") % 2)
    assert find_hot_keys(df, "key", distinct_on=["kind"]) == {}


def test_find_hot_keys_ignores_skew_in_tiny_table(spark, spread_wide):
    assert find_hot_keys(spark.range(6).selectExpr("7 AS key"), "key") == {}


@pytest.mark.parametrize("hot_value", ["7", "NULL"])
@pytest.mark.parametrize("how", ["left", "full"])
def test_skew_join_distributes_hot_key_across_partitions(
    spark, spread_wide, how, hot_value
):
    owner_side = one_side(spark.range(NUM_ROWS).toDF("owner"), "owner")
    joined_df = skew_join(
        many_side(create_skewed_df(spark, hot_value), "key", ["id"]), owner_side, how
    )
    # Reference a column from each side so the optimizer cannot eliminate the join.
    assert (
        get_largest_partition_fraction(joined_df.filter("hash(id, owner) <> 0"))
        < 2 / NUM_PARTITIONS
    )


def test_star_join_distributes_hot_key_on_nullable_side(spark, spread_wide):
    star = StarJoin.around(spark.range(NUM_ROWS).toDF("owner"), "owner")
    joined_df = star.attach(
        "owner", many_side(create_skewed_df(spark), "key", ["id"])
    ).rows
    assert get_largest_partition_fraction(joined_df) < 2 / NUM_PARTITIONS


def test_star_join_distributes_hot_key_fanout_in_next_join(spark, spread_wide):
    star = (
        StarJoin.around(
            spark.range(NUM_ROWS).selectExpr("id AS owner", "-id AS other"), "owner"
        )
        .attach("owner", many_side(create_skewed_df(spark), "key", ["id"]))
        .attach("other", one_side(spark.range(-NUM_ROWS, 1).toDF("partner"), "partner"))
    )
    assert set(star.on("other").hot_keys) == {-7}
    assert get_largest_partition_fraction(star.rows) < 2 / NUM_PARTITIONS


def test_detects_hot_keys_per_group(spark, spread_wide):
    small_df = spark.range(300).selectExpr(
        "id", "if(id < 100, 5, id) AS key", "'small' AS part"
    )
    df = create_skewed_df(spark).withColumn("part", lit("large")).unionByName(small_df)
    keys_by_group = find_hot_keys_by_group(df, "part", "key")
    assert {group: set(keys) for group, keys in keys_by_group.items()} == {
        "large": {7},
        "small": {5},
    }


def test_hot_key_detection_runs_no_joins(spark, at_scale, odd_extracts, monkeypatch):
    sampled_dfs = []
    original_sampled = hot_keys._sampled

    def spy_sampled(df, partitions):
        sampled_dfs.append(df)
        return original_sampled(df, partitions)

    monkeypatch.setattr(hot_keys, "_sampled", spy_sampled)
    gene_records(Sources(spark, odd_extracts))
    tables_per_sample = [
        {file.split("/")[-2] for file in df.inputFiles()} for df in sampled_dfs
    ]
    assert all(len(tables) == 1 for tables in tables_per_sample)
    assert tables_per_sample.count({"human_annotation.parquet"}) == 1


def test_duplicate_index_makes_identical_rows_unique(spark, spread_wide):
    indexed_df = with_duplicate_index(create_skewed_df(spark).select("key"), "copy")
    assert indexed_df.distinct().count() == NUM_ROWS


def test_star_join_right_only_rows_stay_unmatched_in_later_joins(spark):
    create_df = partial(spark.createDataFrame, schema="id long, other long")
    star = (
        StarJoin.around(create_df([(1, 10)]), "id")
        .attach(
            "id", one_side(create_df([(2, 10)]).toDF("bin", "bin_other"), "bin"), "full"
        )
        .attach("other", one_side(spark.range(10, 12).toDF("gene"), "gene"), "full")
    )
    assert_same_rows(
        star.rows,
        [
            (1, 10, None, None, 10),
            (None, None, 2, 10, None),
            (None, None, None, None, 11),
        ],
    )


def test_group_aggregates_are_exact_and_avoid_partition_skew(spark, spread_wide):
    df = create_skewed_df(spark).repartition(NUM_PARTITIONS, "id")
    with session_settings(
        spark, {"spark.sql.files.minPartitionNum": str(NUM_PARTITIONS)}
    ):
        result_df = with_group_aggregates(
            df, ["key"], size=count("*"), last=F.max("id")
        )
        assert (
            get_largest_partition_fraction(result_df.filter("size > 0"))
            < 2 / NUM_PARTITIONS
        )
    hot_rows = [(n, 7, NUM_ROWS // 3, NUM_ROWS - 3) for n in range(0, NUM_ROWS, 3)]
    assert_same_rows(
        result_df, hot_rows + [(n, n + 100, 1, n) for n in range(NUM_ROWS) if n % 3]
    )


def test_bridge_sets_are_distinct_non_null_and_sorted_by_code_point(spark):
    bridge_df = spark.createDataFrame(
        [(1, 1), (1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (2, 5), (3, 99)],
        "owner int, label int",
    )
    labels_df = spark.createDataFrame(
        [(1, "b"), (2, "𝒜"), (3, "Ａ"), (4, ""), (5, None)], "id int, text string"
    )
    bridge_side = many_side(bridge_df, "label", ["owner"])
    sets_df = collect_sets_via_bridge(
        bridge_side, one_side(labels_df, "id"), "owner", "text", "texts"
    )
    assert_same_rows(sets_df, [(1, ["", "b", "Ａ", "𝒜"]), (2, [])])


@pytest.mark.parametrize("is_crowded", [False, True])
def test_deduplicate_with_set_collects_per_key_and_is_empty_for_null_key(
    spark, is_crowded
):
    df = spark.createDataFrame(
        [
            ("k", "a", "x"),
            ("k", "a", "x"),
            ("k", None, "y"),
            (None, "a", "x"),
            (None, "a", "y"),
        ],
        "key string, detail string, value string",
    )
    assert_same_rows(
        deduplicate_with_set(df, ["key"], ["detail"], "value", is_crowded),
        [("k", "a", ["x", "y"]), ("k", None, ["x", "y"]), (None, "a", [])],
    )


def test_deduplicate_with_set_avoids_partition_skew(spark, spread_wide):
    df = create_skewed_df(spark).withColumn("odd", col("id") % 2)
    sets_df = deduplicate_with_set(df, ["key"], ["id"], "odd")
    assert get_largest_partition_fraction(sets_df) < 2 / NUM_PARTITIONS
    assert sets_df.filter("odd = array(0, 1)").count() == NUM_ROWS // 3
