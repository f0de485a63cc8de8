"""Compare approximate statistics with exact values and test report-specific rules."""

import math

import numpy as np

from orthoweave.analysis.scores import CELL_EFFECT_COLUMN, score_quantiles
from orthoweave.analysis.viability import candidate_gene_ranking
from orthoweave.plans import sql as plans_sql
from orthoweave.quality import sql as quality_sql
from orthoweave.quality.calls import (
    QUARANTINE_FOLDER,
    VALID_FOLDER,
    ortholog_validation,
)
from orthoweave.quality.keys import hot_join_keys
from orthoweave.quality.profile import profile_columns, record_column_profile
from orthoweave.sources.registry import CONSTRAINT_SCORES
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    run_query,
    to_sorted_tuples,
)
from tests.tables import records_with_ids, records, write_extracts


def test_profile_has_exact_counts_and_accurate_distinct_estimates(spark, extracts):
    dataset = run_query(extracts, plans_sql.GENE_RECORDS)
    profile = record_column_profile(spark, extracts).collect()
    assert len({row.column_name for row in profile}) == len(profile) == 59
    for row in profile:
        column = dataset[row.column_name]
        n_distinct = len(column.drop_null().unique())
        assert (row.row_count, row.null_count) == (len(column), column.null_count)
        assert abs(row.distinct_estimate - n_distinct) <= min(
            n_distinct, max(2, 0.05 * n_distinct)
        )


def test_distinct_estimate_is_accurate_at_high_cardinality(spark):
    (row,) = profile_columns(
        spark.range(300_000).selectExpr("string(id) AS text")
    ).collect()
    assert abs(row.distinct_estimate / 300_000 - 1) < 0.05


def test_deciles_are_observed_values_within_rank_tolerance(spark, extracts):
    tables = dict.fromkeys(CONSTRAINT_SCORES, "gnomad_plof")
    tables[CELL_EFFECT_COLUMN] = (
        "(FROM human_annotation WHERE provider = 'achilles_gene_effect')"
    )
    deciles = sorted(score_quantiles(spark, extracts).collect())
    for score, table in tables.items():
        finite = run_query(
            extracts, f"SELECT {score} FROM {table} WHERE isfinite({score})"
        )
        values = finite[score].to_numpy()
        score_deciles = [row for row in deciles if row.score == score]
        assert [row.decile for row in score_deciles] == (
            list(range(1, 10)) if len(values) else []
        )
        for row in score_deciles:
            assert row.value_count == len(values)
            assert row.estimate in values
            assert np.mean(values < row.estimate) <= row.decile / 10 + 0.005
            assert np.mean(values <= row.estimate) >= row.decile / 10 - 0.005


def assert_hot_keys_are_found(spark, folder):
    counts = to_sorted_tuples(run_query(folder, quality_sql.ROWS_PER_JOIN_KEY))
    exact_counts = {
        (name, key): (total, row_count) for name, key, total, row_count in counts
    }
    hot_keys = hot_join_keys(spark, folder).collect()
    for name, key, total, estimate in hot_keys:
        expected_total, row_count = exact_counts.pop((name, key))
        assert total == expected_total
        assert row_count >= 0.005 * total >= abs(estimate - row_count)
    assert all(row_count < 0.01 * total for total, row_count in exact_counts.values())


def test_hot_keys_are_detected_with_counts_within_tolerance(spark, extracts):
    assert_hot_keys_are_found(spark, extracts)


def test_hot_key_is_detected_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    gene_ids = [*range(10, 50_000), *[1] * 510, *[2] * 240]
    orthologs = records_with_ids("mouse_gene_id", [(gene_id,) for gene_id in gene_ids])
    assert_hot_keys_are_found(spark, write_extracts(tmp_path, ortholog=orthologs))


def test_validation_writes_each_ortholog_to_exactly_one_table(
    spark, odd_extracts, tmp_path
):
    for name in (VALID_FOLDER, QUARANTINE_FOLDER):
        spark.range(3).write.parquet(str(tmp_path / name))
    ortholog_validation(spark, odd_extracts, str(tmp_path))
    valid_df = spark.read.parquet(str(tmp_path / VALID_FOLDER))
    quarantine_df = spark.read.parquet(str(tmp_path / QUARANTINE_FOLDER))
    assert quarantine_df.filter("size(problems) = 0").isEmpty()
    combined_df = valid_df.unionByName(quarantine_df.drop("problems"))
    assert_matches_sql(combined_df, odd_extracts, "FROM ortholog")


def test_candidates_are_uncurated_with_a_finite_score_and_ties_share_a_rank(
    spark, at_scale, tmp_path
):
    scores = [
        (1, 0.2),
        (1, 0.9),
        (2, 0.2),
        (3, 0.5),
        (3, -math.inf),
        (4, math.nan),
        (5, 0.1),
    ]
    pairs = [(1, 1), (1, 1), (2, 1), (1, 2), (1, 3), (1, 4), (1, 5), (9, 2)]
    folder = write_extracts(
        tmp_path,
        mouse_gene=[{"id": 1}, {"id": 2}],
        human_gene=[{"id": gene_id} for gene_id in range(1, 6)],
        ortholog=records_with_ids("mouse_gene_id human_gene_id", pairs),
        viability=records(
            "id stage mouse_gene_id category",
            *((n, "adult", n, "lethal") for n in (1, 2, 9)),
        ),
        gnomad_plof=records_with_ids("human_gene_id oe_lof_upper", scores),
        human_annotation=records("id provider human_gene_id", (1, "clingen", 5)),
    )
    ranking = candidate_gene_ranking(spark, folder).drop("hgnc_acc_id", "symbol")
    assert_same_rows(ranking, [(1, 0.2, 2, 1), (2, 0.2, 1, 1), (3, 0.5, 1, 3)])
