from collections import Counter

import pytest

from orthoweave.plans import release, sql
from orthoweave.quality.preview import preview_parquet
from orthoweave.quality.verification import verify_release
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    run_query,
    to_sorted_tuples,
)
from tests.tables import write_extracts

DATASET_SQL = {
    "gene_records": sql.GENE_RECORDS,
    "ortholog_mapping": sql.ORTHOLOG_MAPPING,
}


def test_build_overwrites_previous_release_and_partial_output(
    spark, tiny_extracts, tmp_path
):
    spark.range(5).write.parquet(str(tmp_path / "ortholog_mapping"))
    # Simulate an interrupted write with dummy corrupt files.
    attempt_dir = tmp_path / "gene_records" / "_temporary" / "0" / "task_1"
    attempt_dir.mkdir(parents=True)
    (attempt_dir / "part-1.parquet").write_text("half a file")
    (tmp_path / "gene_records" / "part-0.parquet").write_text("half a file")
    (tmp_path / "notes.txt").write_text("not part of a release")

    release.release_build(spark, tiny_extracts, str(tmp_path))

    for name, query in DATASET_SQL.items():
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / name)), tiny_extracts, query
        )
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("limit", [0, 7, 10**6])
def test_limit_writes_subset_of_each_final_dataset(
    spark, tiny_extracts, tmp_path, limit
):
    release.release_build(spark, tiny_extracts, str(tmp_path), limit)
    for name, query in DATASET_SQL.items():
        full_table = run_query(tiny_extracts, query)
        df = spark.read.parquet(str(tmp_path / name))
        row_counts = Counter(map(repr, to_sorted_tuples(df)))
        assert df.columns == full_table.column_names
        assert row_counts.total() == min(limit, full_table.num_rows)
        assert row_counts <= Counter(map(repr, to_sorted_tuples(full_table)))


def test_verification_counts_missing_unexpected_and_duplicate_rows(spark, tmp_path):
    ids = [{"id": row_id} for row_id in (1, 2, 3)]
    folder = write_extracts(tmp_path / "extracts", ortholog=ids, mouse_gene=ids)
    root = tmp_path / "release"
    # Simulate a corrupt release: ortholog 1 is duplicated, 3 is missing and 9 has no source row.
    corrupt_df = spark.createDataFrame(
        [
            (1, None, 1, None),
            (1, None, 1, None),
            (2, None, None, None),
            (9, None, None, None),
        ],
        "o_id long, f_id long, mg_id long, hg_id long",
    )
    for name in DATASET_SQL:
        corrupt_df.write.parquet(str(root / name))
    assert_same_rows(
        verify_release(spark, folder, str(root)),
        [
            ("gene_records", "ortholog", 3, 1, 1, 1),
            ("gene_records", "fusil", 0, 0, 0, 0),
            ("gene_records", "mouse_gene", 3, 2, 0, 0),
            ("gene_records", "human_gene", 0, 0, 0, 0),
            ("ortholog_mapping", "ortholog", 3, 1, 1, 1),
        ],
    )


def test_preview_handles_arrays_nulls_and_dotted_column_names(spark, tmp_path):
    path = str(tmp_path / "data")
    rows = [(2, None, ""), (-1, ["a", "b"], " x\n"), (3, [], "unseen")]
    spark.createDataFrame(
        rows, "id long, `a.b` array<string>, text string"
    ).write.parquet(path)
    assert_same_rows(
        preview_parquet(spark, path, 2, ["id"]),
        [
            *[(0, 0, "id", "-1"), (0, 1, "a.b", "[a, b]"), (0, 2, "text", " x\n")],
            *[(1, 0, "id", "2"), (1, 1, "a.b", "<null>"), (1, 2, "text", "")],
        ],
    )
    assert preview_parquet(spark, path).select("row_index").distinct().count() == 3


def test_preview_defaults_to_read_order(spark, tmp_path):
    spark.range(5, 99, numPartitions=1).write.parquet(str(tmp_path / "data"))
    cells = preview_parquet(spark, str(tmp_path / "data")).select("row_index", "value")
    assert_same_rows(cells, [(index, str(index + 5)) for index in range(10)])
