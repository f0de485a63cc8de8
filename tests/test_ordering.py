import random
from itertools import groupby
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from orthoweave.operators.ordering import (
    find_consecutive_runs,
    summarize_with_median,
    with_lead,
    with_row_index,
    with_rank,
    with_exclusive_running_sum,
)
from orthoweave.operators.preview import ROWS_PER_TASK, limit_rows
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("at_scale")

_random_choice = random.Random(0).choice
# The data is skewed so that group 'a' and the value 5 each span several range partitions.
ROWS = [
    (n, _random_choice("aaaab"), float(_random_choice([5] * 20 + [*range(-9, 20)])))
    for n in range(301)
]
ROWS.append((301, "single", 0.5))


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "id long, grp string, value double")


def get_sorted_rows_by_group():
    sorted_rows = sorted(ROWS, key=lambda row: (row[1], row[2], row[0]))
    return {key: list(group) for key, group in groupby(sorted_rows, lambda row: row[1])}


def test_row_index_is_contiguous_across_partitions(rows):
    sorted_rows = sorted(ROWS, key=lambda row: (row[2], row[0]))
    expected = [(*row, index) for index, row in enumerate(sorted_rows)]
    assert_same_rows(with_row_index(rows, ["value", "id"], "place"), expected)


def test_ties_share_a_rank_and_leave_a_gap(rows):
    expected = [(*row, 1 + sum(other[2] < row[2] for other in ROWS)) for row in ROWS]
    assert_same_rows(with_rank(rows, "value", "id", "rank"), expected)


def test_lead_returns_next_value_within_group(rows):
    expected = [
        (*row, next_id)
        for group in get_sorted_rows_by_group().values()
        for row, next_id in zip(group, [r[0] for r in group[1:]] + [None], strict=True)
    ]
    assert_same_rows(with_lead(rows, "grp", ["value", "id"], next_id="id"), expected)


def test_running_sum_spans_partitions_including_null_group(rows):
    expected = [
        (row[0], None if key == "a" else key, row[2], sum(r[0] for r in group[:index]))
        for key, group in get_sorted_rows_by_group().items()
        for index, row in enumerate(group)
    ]
    rows = rows.withColumn("grp", expr("nullif(grp, 'a')"))
    totals = with_exclusive_running_sum(
        rows, ["grp"], ["value", "id"], col("id"), "before"
    )
    assert_same_rows(totals, expected)


def test_medians_are_exact(rows):
    values = {
        key: [row[2] for row in group]
        for key, group in get_sorted_rows_by_group().items()
    }
    expected = [(key, len(v), mean(v), median(v)) for key, v in values.items()]
    assert_same_rows(summarize_with_median(rows, ["grp"], "value", "id"), expected)


def test_median_averages_middle_values_for_even_row_count(spark):
    df = spark.range(4).selectExpr("id", "'a' AS grp", "double(id * id) AS value")
    assert_same_rows(
        summarize_with_median(df, ["grp"], "value", "id"), [("a", 4, 3.5, 2.5)]
    )


def test_consecutive_runs_span_partitions(spark):
    labels = {"1": "a" * 150 + "bab" + "c" * 70 + "a", "2": "aab"}
    rows = [
        (t, n // 2, n, label)
        for t, text in labels.items()
        for n, label in enumerate(text)
    ]
    df = spark.createDataFrame(
        rows, "track string, position long, id long, label string"
    )
    expected = []
    for track in labels:
        track_rows = [row for row in rows if row[0] == track]
        for run_number, (label, run) in enumerate(
            groupby(track_rows, lambda row: row[3]), start=1
        ):
            positions = [row[1] for row in run]
            expected.append(
                (track, run_number, label, positions[0], positions[-1], len(positions))
            )
    assert_same_rows(
        find_consecutive_runs(df, "track", "position", "id", "label"), expected
    )


@pytest.mark.parametrize("limit", [2 * ROWS_PER_TASK + 1, 2**40])
def test_large_limit_is_exact_and_stays_distributed(spark, limit):
    limited_df = limit_rows(spark.range(3 * ROWS_PER_TASK, numPartitions=6), limit)
    partitions = limited_df.groupBy(spark_partition_id()).count().collect()
    assert (
        limited_df.columns == ["id"]
        and max(size for _, size in partitions) <= ROWS_PER_TASK
    )
    assert (
        limited_df.count()
        == limited_df.distinct().count()
        == min(limit, 3 * ROWS_PER_TASK)
    )
