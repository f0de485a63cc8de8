from pathlib import Path
from types import SimpleNamespace

import pytest

from orthoweave.runtime.session import (
    build_session,
    fits_broadcast_threshold,
    session_settings,
)
from orthoweave.runtime.threads import run_concurrently
from orthoweave.runtime.workspace import (
    SHARED_FOLDER_SETTING,
    ScratchTables,
    list_folder,
    materialize,
    materialize_with_count,
    create_scratch_folder,
)


def test_scratch_tables_are_written_to_shared_folder(spark):
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3), "test")
    assert materialized_df.count() == 3
    assert all(
        Path(root).name in Path(file).parts for file in materialized_df.inputFiles()
    )


def test_materialize_with_count_returns_row_count(spark):
    assert materialize_with_count(spark.range(5).repartition(3), "test")[1] == 5
    assert (
        materialize_with_count(spark.range(5).filter("id > 9").distinct(), "test")[1]
        == 0
    )


def check_table_files_exist(*tables):
    return [
        bool(list_folder(table.sparkSession, table.inputFiles()[0])) for table in tables
    ]


def test_scratch_scope_drops_its_tables_and_promotes_retained_ones_to_parent(spark):
    before_df = materialize(spark.range(1), "test")
    with ScratchTables():
        with ScratchTables() as inner_scope:
            early_df, late_df, retained_df = (
                materialize(spark.range(2), "test") for _ in range(3)
            )
            inner_scope.drop_all_but(late_df, retained_df)
            assert check_table_files_exist(early_df, late_df, retained_df) == [
                False,
                True,
                True,
            ]
            inner_scope.keep(retained_df)
        assert (
            check_table_files_exist(late_df, retained_df) == [False, True]
            and retained_df.count() == 2
        )
    after_df = materialize(spark.range(3), "test")
    assert check_table_files_exist(before_df, retained_df, after_df) == [
        True,
        False,
        True,
    ]


def test_scratch_scope_drops_tables_but_preserves_output_on_error(spark):
    with pytest.raises(RuntimeError), ScratchTables():
        table = materialize(spark.range(3), "test")
        output = create_scratch_folder(spark, "output")
        table.write.mode("append").parquet(output)
        raise RuntimeError
    assert (
        check_table_files_exist(table) == [False]
        and spark.read.parquet(output).count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


@pytest.mark.parametrize(
    ("threshold", "small"), [("10MB", True), ("1k", False), ("-1", False)]
)
def test_broadcast_size_check_uses_configured_threshold(spark, threshold, small):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert fits_broadcast_threshold(spark.range(10_000)) == small


def test_build_session_preserves_existing_settings(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/London"}):
        assert build_session().conf.get("spark.sql.session.timeZone") == "Europe/London"


def test_session_settings_are_restored_on_error(spark):
    settings = {"spark.sql.shuffle.partitions": "99", "orthoweave.test": "on"}
    original_values = [spark.conf.get(name, None) for name in settings]
    with pytest.raises(RuntimeError), session_settings(spark, settings):
        raise RuntimeError
    assert [spark.conf.get(name, None) for name in settings] == original_values


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda x: 1 / x, [1, 0])
