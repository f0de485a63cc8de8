"""Check the grain and join semantics of each dataset on a small handwritten fixture."""

import pytest

from orthoweave.plans import flat, mapping, wide
from orthoweave.sources import Sources
from tests.comparison import assert_same_rows
from tests.tables import records, write_extracts


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("genes"),
        mouse_gene=records("id symbol", (1, "Aa"), (2, "Lone")),
        human_gene=records("id symbol", (1, "AA"), (3, "LONE")),
        # Mouse gene 9 was withdrawn, so ortholog 11 has a dangling foreign key.
        ortholog=records("id mouse_gene_id human_gene_id", (10, 1, 1), (11, 9, None)),
        fusil=records("id ortholog_id mouse_gene_id", (20, 10, 1), (21, 99, 2)),
        viability=records(
            "id stage mouse_gene_id allele_accession_id allele_symbol category",
            (1, "adult", 1, "AL:1", "ko1", "viable"),
            (2, "adult", 1, "AL:1", "ko1", "viable"),
            (3, "adult", 1, "AL:1", "KO1", "lethal"),
            (4, "adult", 1, None, "ko2", "lethal"),
            (1, "embryo", 2, "AL:2", "ko3", "lethal"),
        ),
        gene_synonym=records(
            "id species synonym", (1, "mouse", "b"), (1, "human", "B")
        ),
        gene_synonym_relation=records(
            "gene_id species synonym_id", *[(1, "mouse", 1)] * 2
        ),
        mapping_filter=records("id species gene_id", (1, "mouse", 2), (5, "mouse", 9)),
        human_annotation=records(
            "id provider human_gene_id",
            (1, "clingen", 3),
            (2, "clingen", 3),
            (1, "idg", 3),
        ),
    )


def test_mouse_gene_wide_has_one_row_per_allele_with_results_by_accession(
    spark, folder
):
    genes = wide.mouse_gene_wide(spark, folder)
    assert_same_rows(
        genes.select("mg_id", "mgs_synonyms", *wide.ALLELE_COLUMNS, "cav_category"),
        [
            (1, ["b"], "AL:1", "ko1", ["lethal", "viable"]),
            (1, ["b"], "AL:1", "KO1", ["lethal", "viable"]),
            (1, ["b"], None, "ko2", []),
            (2, [], None, None, []),
        ],
    )


def test_gene_records_preserve_rows_without_matching_ortholog(spark, folder):
    ids = wide.gene_records(Sources(spark, folder)).select(
        "o_id", "f_id", "mg_id", "hg_id"
    )
    assert_same_rows(
        ids,
        [
            *[(10, 20, 1, 1)] * 3,
            (11, None, None, None),
            (None, 21, None, None),
            (None, None, 2, None),
            *[(None, None, None, 3)] * 2,
        ],
    )


def test_mapping_variants_join_filter_rows_on_different_keys(spark, folder):
    published_df = mapping.ortholog_mapping(Sources(spark, folder))
    by_owner_df = mapping.ortholog_mapping_by_owner(spark, folder)
    flat_df = mapping.ortholog_mapping_flat(spark, folder)
    assert_same_rows(published_df.select("o_id", "mmf_id"), [(10, 1), (11, None)])
    assert_same_rows(by_owner_df.select("o_id", "mmf_id"), [(10, None), (11, 5)])
    assert_same_rows(flat_df.select("o_id", "mmf_id"), [(10, None), (11, None)])


def test_mouse_gene_flat_fans_out_viability_rows_on_duplicate_links(spark, folder):
    counts = flat.mouse_gene_flat(spark, folder).groupBy("mg_id", "f_id").count()
    assert_same_rows(counts, [(1, 20, 4 * 2), (2, 21, 1)])


def test_human_gene_flat_joins_drug_targets_on_their_primary_key(spark, folder):
    flat_df = flat.human_gene_flat(spark, folder).select("hg_id", "idg_id").distinct()
    wide_df = wide.human_gene_wide(spark, folder).select("hg_id", "idg_id").distinct()
    assert_same_rows(flat_df, [(1, 1), (3, None)])
    assert_same_rows(wide_df, [(1, None), (3, 1)])


@pytest.mark.parametrize(
    ("job", "view"),
    [
        (wide.mouse_gene_wide, "mouse"),
        (wide.human_gene_wide, "human"),
        (mapping.mouse_mapping, "mouse_mapping"),
        (mapping.human_mapping, "human_mapping"),
    ],
)
def test_job_replaces_existing_temp_view(spark, folder, job, view):
    spark.range(1).createOrReplaceTempView(view)
    df = job(spark, folder)
    assert_same_rows(spark.table(view), df)
