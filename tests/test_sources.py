from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id

from orthoweave.analysis import sql as analysis_sql
from orthoweave.analysis.viability import gene_viability_consensus
from orthoweave.plans import sql
from orthoweave.plans.mapping import mouse_mapping
from orthoweave.sources import (
    MOUSE,
    SOURCES,
    Database,
    EvenRanges,
    ExplicitRanges,
    Sources,
)
from orthoweave.sources.landing import LandingZone, source_landing
from orthoweave.sources.read_ranges import (
    LARGE_SOURCES,
    balanced_read_ranges,
    compute_balanced_splits,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.databases import PASSWORD, USER, create_database


@pytest.fixture(scope="module")
def database(spark, odd_extracts):
    return create_database(spark, odd_extracts, ["mouse_gene", MOUSE.links])


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    "split",
    [
        None,
        EvenRanges("id", 5, (0, 999_999)),
        EvenRanges("id", 4, (20, 40)),
        EvenRanges("mgi_start", 3),
        ExplicitRanges("id", [50, 10, 10]),
        ExplicitRanges("mgi_start", [2**33 + 200]),
        ExplicitRanges("id", []),
    ],
    ids=str,
)
def test_jdbc_read_preserves_rows_and_schema_for_any_split(
    spark, database, odd_extracts, split
):
    actual_df = database.extract(spark, "mouse_gene", split)
    expected_df = Sources(spark, odd_extracts).prefixed("mouse_gene")
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    ("settings", "rows_per_range"),
    [
        ({}, 90),
        ({"rows_per_range": 10}, 10),
        ({"rows_per_range": 10, "max_ranges": 3}, 30),
    ],
)
def test_partitions_are_balanced_despite_outlier_id(
    spark, database, settings, rows_per_range
):
    sizes = get_partition_sizes(
        Sources(spark, replace(database, **settings)).plain("mouse_gene")
    )
    assert sum(sizes) == 90
    assert max(sizes) < 2 * rows_per_range
    assert len(sizes) <= 90 / rows_per_range


def test_partitioned_read_preserves_rows_with_null_and_skewed_keys(
    spark, database, odd_extracts
):
    links = Sources(spark, replace(database, rows_per_range=5)).plain(MOUSE.links)
    assert len(get_partition_sizes(links)) > 5
    assert_same_rows(links, Sources(spark, odd_extracts).plain(MOUSE.links))


def test_source_table_name_can_be_overridden(spark, database):
    remapped_db = replace(database, table_names={"human_gene": "mouse_gene"})
    assert "hg_mgi_start" in Sources(spark, remapped_db).prefixed("human_gene").columns


def test_balanced_splits_avoid_skew_of_equal_width_ranges(
    spark, database, odd_extracts
):
    splits = compute_balanced_splits(Sources(spark, odd_extracts), ["mouse_gene"], 3)
    balanced_df = Sources(spark, replace(database, splits=splits)).plain("mouse_gene")
    assert (
        max(
            get_partition_sizes(
                database.extract(spark, "mouse_gene", EvenRanges("id", 3))
            )
        )
        == 89
    )
    assert max(get_partition_sizes(balanced_df)) <= 31


def test_database_source_reads_adult_and_embryo_viability(spark, tiny_extracts):
    names = ["mouse_gene", "combined_adult_viability", "embryo_viability"]
    consensus_df = gene_viability_consensus(
        spark, create_database(spark, tiny_extracts, names)
    )
    assert_matches_sql(
        consensus_df, tiny_extracts, analysis_sql.GENE_VIABILITY_CONSENSUS
    )


# The JDBC URLs and credentials are dummy test values.
@pytest.mark.parametrize(
    "url",
    [
        f"jdbc:postgresql://db.example/genes?user={USER}&password={PASSWORD}",
        f"jdbc:mysql://{USER}:{PASSWORD}@db.example/genes",
        f"jdbc:sqlserver://db.example;password={PASSWORD}",
        f"jdbc:oracle:thin:{USER}/{PASSWORD}@db.example",
    ],
)
def test_database_str_redacts_password(url):
    redacted = str(Database(url, USER, PASSWORD))
    assert "db.example" in redacted
    assert PASSWORD not in redacted


# These JDBC URLs are also dummy test values.
@pytest.mark.parametrize(
    ("url", "shown"),
    [
        (f"jdbc:mysql://(host=h,password={PASSWORD})/db", "jdbc:mysql"),
        (f"jdbc:teradata://h/USER=u,PASSWORD={PASSWORD}", "jdbc:teradata://h"),
        (f"jdbc:db2://h:5/db:password={PASSWORD};", "jdbc:db2://h:5"),
        (f"jdbc:mysql://u:1234/{PASSWORD}@h/db", "jdbc:mysql"),
        (f"jdbc:postgresql://h:5/db?password=x@{PASSWORD}", "jdbc:postgresql"),
        (PASSWORD, ""),
    ],
)
def test_database_str_omits_url_parts_that_may_contain_password(url, shown):
    assert str(Database(url)) == f"database {shown}"


def test_unknown_source_raises(spark, tiny_extracts):
    with pytest.raises(ValueError, match="Unknown source 'rat_gene'"):
        Sources(spark, tiny_extracts).plain("rat_gene")


def test_landing_rerun_overwrites_folders_and_views(
    spark, odd_extracts, tiny_extracts, tmp_path
):
    source_landing(spark, odd_extracts, str(tmp_path))
    source_landing(spark, tiny_extracts, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == set(SOURCES)
    assert_matches_sql(spark.table("ortholog"), tiny_extracts, sql.ORTHOLOG_CALLS)
    mapping_df = mouse_mapping(spark, LandingZone(str(tmp_path)))
    assert_matches_sql(mapping_df, tiny_extracts, sql.MOUSE_MAPPING)


def test_read_ranges_are_balanced_with_exact_row_counts(spark, extracts):
    ranges = sorted(balanced_read_ranges(spark, extracts).collect())
    for name in LARGE_SOURCES:
        keys_df = Sources(spark, extracts).plain(name).select(SOURCES[name].split_key)
        keys = keys_df.dropna().toPandas().iloc[:, 0]
        source_ranges = [row for row in ranges if row.prefix == SOURCES[name].prefix]
        assert [row.range_no for row in source_ranges] == list(
            range(16 if len(keys) else 0)
        )
        assert sum(row.row_count for row in source_ranges) == len(keys)
        for prev_row, row in zip(
            source_ranges[-1:] + source_ranges, source_ranges, strict=False
        ):
            assert row.lower_key == prev_row.upper_key
            assert (row.lower_key is None) == (row.range_no == 0)
            above = keys if row.lower_key is None else keys[keys >= row.lower_key]
            in_range = above if row.upper_key is None else above[above < row.upper_key]
            assert (row.row_count, row.total_rows) == (len(in_range), len(keys))
            assert (
                row.row_count <= len(keys) * (1 / 16 + 0.01) + keys.value_counts().max()
            )
