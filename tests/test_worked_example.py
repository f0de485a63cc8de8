"""End-to-end job tests against a small sample dataset with manually computed expected results.

Mouse genes 1 and 2 both map to human gene 1, and mouse genes 2 and 3 share an accession. Ortholog
13 and FUSIL row 22 have dangling foreign keys. All genes and names are synthetic.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from orthoweave.catalog.model import Catalog, CatalogError
from orthoweave.changes.pending import ChangeFeedOverlay
from orthoweave.jobs import PUBLISHERS, RELEASE_READERS, REPORTS, STREAMS
from orthoweave.lookups.records import look_up_records, look_up_release
from orthoweave.plans.release import Release, release_build
from tests.comparison import assert_same_rows
from tests.tables import START_TIME, records, write_extracts

JOBS = {**PUBLISHERS, **REPORTS, **STREAMS}
DAYS = [START_TIME + timedelta(days=offset) for offset in range(6)]
_ = None

SOURCE_TABLES = {
    "mouse_gene": records(
        "id mgi_gene_acc_id symbol name mgi_chromosome mgi_start mgi_stop type",
        (1, "M:1", "Abc", "alpha kinase", "1", 100, 200, "gene"),
        (2, "M:2", "Abd", _, "1", 200, 300, "gene"),
        (3, "M:2", "Xyz", _, "1", 250, 260, _),
        (4, _, _, _, "1", 150, 50, _),
    ),
    "human_gene": records(
        "id hgnc_acc_id symbol", (1, "H:1", "ABC"), (2, "H:2", "DEF"), (3, "H:3", _)
    ),
    "ortholog": records(
        "id mouse_gene_id human_gene_id category is_max_human_to_mouse is_max_mouse_to_human "
        "support support_count",
        (10, 1, 1, "GOOD", "max", "max", "Elm,Fir", 5),
        (11, 2, 1, "LOW", "max", "max", " fir ,OAK,fir", 2),
        (12, 3, 2, "LOW", "not_max", "max", "Elm", 1),
        (13, 9, _, _, _, _, _, _),
    ),
    "fusil": records(
        "id ortholog_id mouse_gene_id bin_code",
        *[(20, 10, 1, "CL"), (21, 12, 1, "VN"), (22, 99, _, "VN")],
    ),
    "viability": records(
        "id stage mouse_gene_id allele_accession_id allele_symbol category",
        (30, "adult", 1, "A1", "ko", "lethal"),
        (31, "adult", 1, "A1", "KO", "viable"),
        (32, "adult", 3, "A2", "ko", "viable"),
        (33, "embryo", 1, "A3", "ko", "lethal"),
        (34, "juvenile", 3, "A2", "ko2", " Lethal"),
    ),
    "gene_synonym": records(
        "id species synonym gene_acc_id",
        *[
            (40, "mouse", "Old", "M:1"),
            (41, "mouse", " abc", "M:1"),
            (42, "mouse", "OLD", _),
        ],
        (40, "human", "hold", "H:2"),
    ),
    "gene_synonym_relation": records(
        "gene_id species synonym_id",
        *[
            (1, "mouse", 40),
            (1, "mouse", 40),
            (2, "mouse", 41),
            (3, "mouse", 42),
            (1, "human", 40),
        ],
    ),
    "mapping_filter": records("id species gene_id", (1, "mouse", 2), (2, "human", 2)),
    "gnomad_plof": records(
        "id human_gene_id oe_lof_upper pli", (50, 1, 0.25, 1.0), (51, 1, 0.75, math.nan)
    ),
    "human_annotation": records(
        "id provider human_gene_id mean_gene_effect location_sortable family tdl",
        (60, "achilles_gene_effect", 2, -0.5, _, _, _),
        (61, "hgnc_gene", 1, _, "07q21", _, _),
        (62, "hgnc_gene", 2, _, "Xp11", _, _),
        (1, "idg", 1, _, _, "kinase", "dark"),
        (63, "idg", 2, _, _, "kinase", _),
        (64, "pharos", 2, _, _, _, _),
        (65, "pharos", 2, _, _, _, _),
    ),
    "gene_list_entry": records(
        "entry_id list_id species term submitted_at",
        *[(70, 1, "mouse", "M:1", DAYS[1])] * 2,
        (71, 1, "mouse", "M:2", DAYS[1]),
        (72, 1, "mouse", " old", DAYS[1]),
        (73, 1, "mouse", "abx", DAYS[1]),
        (74, 2, "human", "H:1", DAYS[2]),
        (75, 2, "human", "Hold", DAYS[2]),
        (76, 3, "human", "H:2", DAYS[3]),
        (77, 3, "rat", "M:1", DAYS[3]),
    ),
    "ortholog_change": records(
        "change_id op changed_at ortholog_id mouse_gene_id human_gene_id category",
        (83, "upsert", DAYS[5], 10, 1, 3, "GOOD"),
        (82, "upsert", DAYS[4], 14, 3, 2, _),
        (80, "delete", DAYS[2], 11, _, _, _),
        *[(81, "delete", DAYS[2], 12, _, _, _)] * 2,
    ),
}

LETHAL_AND_VIABLE = ["lethal", "viable"]
WIDE_RECORDS = [
    "o_id f_id mg_id cav_allele_symbol hg_id gnp_id pharos_id",
    *(
        (10, 20, 1, allele, 1, gnp_id, _)
        for allele in ("ko", "KO")
        for gnp_id in (50, 51)
    ),
    *[(11, _, 2, _, 1, 50, _), (11, _, 2, _, 1, 51, _)],
    *[(12, 21, 3, "ko", 2, _, 64), (12, 21, 3, "ko", 2, _, 65)],
    *[
        (13, _, _, _, _, _, _),
        (_, 22, _, _, _, _, _),
        (_, _, 4, _, _, _, _),
        (_, _, _, _, 3, _, _),
    ],
]

# For each job: the columns to compare ("*" for all), followed by the expected rows.
EXPECTED_RESULTS = {
    "release_build": [
        "*",
        ("gene_records", 12, 62, 4, 2, 3),
        ("ortholog_mapping", 4, 16, 4, 2, 2),
    ],
    "next_release_build": [
        "*",
        *[("gene_records", 11, 62, 3, 2, 3), ("ortholog_mapping", 3, 16, 3, 2, 2)],
    ],
    "release_build_limited": [
        "row_limit row_count column_count",
        *[
            (-1, 12, 62),
            (-1, 4, 16),
            (100, 12, 62),
            (100, 4, 16),
            (0, 0, 62),
            (0, 0, 16),
        ],
    ],
    "release_build_verified": [
        "source ids missing",
        *[("ortholog", 4, 0)] * 2,
        *[("fusil", 3, 0), ("mouse_gene", 4, 0), ("human_gene", 3, 0)],
    ],
    "gene_records_publish": WIDE_RECORDS,
    "gene_records_csv_export": WIDE_RECORDS,
    "ortholog_mapping_publish": [
        "o_id mg_symbol mmf_mouse_gene_id hg_symbol hmf_id",
        *[(10, "Abc", 2, "ABC", _), (11, "Abd", _, "ABC", _), (12, "Xyz", _, "DEF", 2)],
        (13, _, _, _, _),
    ],
    "ortholog_calls": ["o_id o_mouse_gene_id", (10, 1), (11, 2), (12, 3), (13, 9)],
    "ortholog_mouse_wide": [
        "o_id mgs_synonyms cav_allele_symbol cav_category",
        *[
            (10, ["Old"], "ko", LETHAL_AND_VIABLE),
            (10, ["Old"], "KO", LETHAL_AND_VIABLE),
            (11, [" abc"], _, []),
        ],
        *[(12, ["OLD"], "ko", ["viable"]), (13, _, _, _)],
    ],
    "ortholog_human_wide": [
        "o_id hgs_synonyms gnp_id pharos_id",
        *(
            (ortholog_id, ["hold"], gnp_id, _)
            for ortholog_id in (10, 11)
            for gnp_id in (50, 51)
        ),
        *[(12, [], _, 64), (12, [], _, 65), (13, _, _, _)],
    ],
    "ortholog_mouse_mapping": [
        "o_id mg_id mmf_id",
        (10, 1, _),
        (11, 2, 1),
        (12, 3, _),
        (13, _, _),
    ],
    "ortholog_human_mapping": [
        "o_id hg_id hmf_id",
        (10, 1, _),
        (11, 1, _),
        (12, 2, 2),
        (13, _, _),
    ],
    "catalog_mouse_build": [
        "mg_id comb_adu_via_id emb_via_category mouse_gen_syn_rel_mouse_gene_synonym_id",
        *[(1, 30, "lethal", 40), (1, 31, "lethal", 40)] * 2,
        *[(2, _, _, 41), (3, 32, _, 42), (4, _, _, _)],
    ],
    "catalog_mapping_build": [
        "o_id gnp_id hgs_synonym",
        *[
            (10, 50, _),
            (10, 51, _),
            (11, 50, _),
            (11, 51, _),
            (12, _, "hold"),
            (13, _, _),
        ],
    ],
    "facet_counts": [
        "*",
        *[("o_category", "GOOD", 4, 1, 1), ("o_category", "LOW", 4, 2, 2)],
        *[("f_bin_code", "CL", 4, 1, 1), ("f_bin_code", "VN", 3, 1, 1)],
        *[("cav_category", "lethal", 4, 1, 1), ("cav_category", "viable", 6, 2, 2)],
        *[("idg_family", "kinase", 8, 3, 2), ("idg_tdl", "dark", 6, 2, 1)],
        ("mg_type", "gene", 6, 2, 1),
    ],
    "gene_name_postings": [
        "*",
        *[("mouse", "abc", 1, ["symbol"], 2), ("mouse", "abc", 2, ["synonym"], 2)],
        *[("mouse", "alpha", 1, ["name"], 1), ("mouse", "kinase", 1, ["name"], 1)],
        *[("mouse", "abd", 2, ["symbol"], 1), ("mouse", "xyz", 3, ["symbol"], 1)],
        *[("mouse", "old", 1, ["synonym"], 2), ("mouse", "old", 3, ["synonym"], 2)],
        *[("human", "abc", 1, ["symbol"], 1), ("human", "def", 2, ["symbol"], 1)],
        ("human", "hold", 1, ["synonym"], 1),
    ],
    "lookup_mouse_accessions": [
        "entry_id mg_id mgs_synonyms cav_allele_symbol cav_category",
        *[
            (70, 1, ["Old"], "ko", LETHAL_AND_VIABLE),
            (70, 1, ["Old"], "KO", LETHAL_AND_VIABLE),
            (71, 2, [" abc"], _, []),
        ],
        *[(71, 3, ["OLD"], "ko", ["viable"]), (72, _, _, _, _), (73, _, _, _, _)],
    ],
    "lookup_human_accessions": [
        "entry_id hg_id hgs_synonyms gnp_oe_lof_upper",
        *[
            (74, 1, ["hold"], 0.25),
            (74, 1, ["hold"], 0.75),
            (75, _, _, _),
            (76, 2, [], _),
        ],
    ],
    "list_ortholog_translation": [
        "entry_id ortholog_id target_accession",
        *[(70, 10, "H:1"), (71, 11, "H:1"), (71, 12, "H:2"), (72, _, _), (73, _, _)],
        *[(74, 10, "M:1"), (74, 11, "M:2"), (75, _, _), (76, 12, "M:2")],
    ],
    "list_term_resolution": [
        "entry_id matched_by gene_count gene_id",
        *[(70, "accession", 1, 1), (71, "accession", 2, _), (72, "synonym", 2, _)],
        *[(73, "none", 0, _), (74, "accession", 1, 1), (75, "synonym", 1, 1)],
        *[(76, "accession", 1, 2), (77, "none", 0, _)],
    ],
    "list_resolution_summary": [
        "*",
        (1, 4, 1, 0, 2, 1),
        (2, 2, 2, 1, 0, 0),
        (3, 2, 1, 0, 0, 1),
    ],
    "list_term_suggestions": [
        "*",
        ("mouse", "abx", "abc", 1, 1),
        ("mouse", "abx", "abd", 1, 1),
    ],
    "ambiguous_gene_names": ["*", ("mouse", "abc", 2, 1, 1), ("mouse", "old", 2, 0, 1)],
    "list_bin_enrichment": [
        "*",
        (2, "CL", 1, 1, 1, 2, 2.0, 0.5),
        (3, "VN", 1, 1, 1, 2, 2.0, 0.5),
    ],
    "foreign_key_audit": [
        "*",
        *[("o_mouse_gene_id", 4, 0, 1, 1, 1), ("o_human_gene_id", 4, 1, 0, 0, 2)],
        *[("f_mouse_gene_id", 3, 1, 0, 0, 2), ("f_ortholog_id", 3, 0, 1, 1, 1)],
        *[("cav_mouse_gene_id", 3, 0, 0, 0, 2), ("iev_mouse_gene_id", 1, 0, 0, 0, 1)],
        *[
            ("mgsr_mouse_gene_id", 4, 0, 0, 0, 2),
            ("mgsr_mouse_gene_synonym_id", 4, 0, 0, 0, 2),
        ],
        *[
            ("hgsr_human_gene_id", 1, 0, 0, 0, 1),
            ("hgsr_human_gene_synonym_id", 1, 0, 0, 0, 1),
        ],
        *[("mmf_mouse_gene_id", 1, 0, 0, 0, 1), ("hmf_human_gene_id", 1, 0, 0, 0, 1)],
        *[("gnp_human_gene_id", 2, 0, 0, 0, 2), ("age_human_gene_id", 1, 0, 0, 0, 1)],
        *[("clin_human_gene_id", 0, 0, 0, 0, 0), ("hgnc_human_gene_id", 2, 0, 0, 0, 1)],
        *[
            ("idg_human_gene_id", 2, 0, 0, 0, 1),
            ("pharos_human_gene_id", 2, 0, 0, 0, 2),
        ],
    ],
    "dangling_keys": ["*", ("o_mouse_gene_id", 9, 1), ("f_ortholog_id", 99, 1)],
    "join_key_disagreements": [
        "*",
        ("mmf_", 1, 2, 1),
        ("idg_", 63, 2, 63),
        ("f_", 21, 1, 3),
    ],
    "stale_best_match_flags": [
        "*",
        (11, "is_max_human_to_mouse", "outranked", 1, 2, 5),
        (12, "is_max_human_to_mouse", "unflagged", 2, 1, 1),
    ],
    "record_fanout_forecast": [
        "*",
        *[(10, 1, 2, 2, 4), (11, 0, 1, 2, 2), (12, 1, 1, 2, 2), (13, 0, 0, 0, 1)],
    ],
    "evidence_coverage": [
        "*",
        (True, True, False, False, True, True, False, 1, 1 / 3),
        (True, False, True, False, True, True, True, 1, 1 / 3),
        (False, False, False, False, False, False, False, 1, 1 / 3),
    ],
    "duplicate_public_ids": ["*", ("mouse", "mgi_gene_acc_id", "M:2", 2, 2, 3, 2)],
    "allele_identity_conflicts": ["*", ("A1", 1, 2, 1, 1, 2), ("A2", 1, 2, 3, 3, 2)],
    "synonym_route_differences": [
        "species gene_id synonym_id route",
        *[("mouse", 1, 41, "accession"), ("mouse", 2, 41, "relation")],
        *[("human", 1, 40, "relation"), ("human", 2, 40, "accession")],
        ("mouse", 3, 42, "relation"),
    ],
    "ortholog_cardinality": [
        "*",
        *[(1, 1, 1, 1, 2, "many_to_one"), (2, 1, 1, 1, 2, "many_to_one")],
        (3, 2, 1, 1, 1, "one_to_one"),
    ],
    "reciprocal_best_orthologs": ["*", (1, 1, 5, 2), (3, 2, 1, _)],
    "support_method_agreement": [
        "*",
        ("elm", "fir", 2, 2, 1, 1 / 3),
        ("fir", "oak", 2, 1, 1, 0.5),
    ],
    "gene_viability_consensus": [
        "mouse_gene_id stage lethal viable verdict",
        *[(1, "adult", 1, 1, "tied"), (1, "embryo", 1, 0, "lethal")],
        *[(3, "adult", 0, 1, "viable"), (3, "juvenile", 1, 0, "lethal")],
    ],
    "drug_target_lethality_rollup": [
        "*",
        *[
            ("family_tdl", "kinase", "dark", 1, 1, 1, 1.0),
            ("tdl", _, "dark", 1, 1, 1, 1.0),
        ],
        *[("family_tdl", "kinase", _, 1, 1, 0, 0.0), ("tdl", _, _, 1, 1, 0, 0.0)],
        *[("family", "kinase", _, 2, 2, 1, 0.5), ("all", _, _, 2, 2, 1, 0.5)],
    ],
    "scores_by_bin": [
        "*",
        *[("CL", "oe_lof_upper", 1, 0.5, 0.5), ("CL", "pli", 1, 1.0, 1.0)],
        ("VN", "mean_gene_effect", 1, -0.5, -0.5),
    ],
    "overlapping_genes": ["*", (1, 2, "1", 1, False), (2, 3, "1", 11, True)],
    "synteny_runs": ["*", ("1", 1, "07", 100, 200, 2), ("1", 2, "X", 250, 250, 1)],
    "ortholog_history": [
        "ortholog_id change_id valid_from valid_to",
        *[
            (10, _, _, DAYS[5]),
            (10, 83, DAYS[5], _),
            (11, _, _, DAYS[2]),
            (12, _, _, DAYS[2]),
        ],
        *[(13, _, _, _), (14, 82, DAYS[4], _)],
    ],
    "mapping_release_diff": [
        "ortholog_id change_type old_human_accession new_human_accession",
        *[
            (10, "changed", "H:1", "H:3"),
            (11, "removed", "H:1", _),
            (12, "removed", "H:2", _),
        ],
        (14, "added", _, "H:2"),
    ],
    "outdated_list_answers": [
        "entry_id target_accession change_type",
        *[(70, "H:1", "lost"), (70, "H:3", "gained"), (71, "H:1", "lost")],
        *[(74, "M:1", "lost"), (76, "M:2", "gained")],
    ],
    "ortholog_groups": [
        "*",
        *(
            (*gene, "mouse", 1, 2, 1)
            for gene in [("mouse", 1), ("mouse", 2), ("human", 1)]
        ),
        *((*gene, "mouse", 3, 1, 1) for gene in [("mouse", 3), ("human", 2)]),
        *[("mouse", 4, "mouse", 4, 1, 0), ("human", 3, "human", 3, 0, 1)],
    ],
    "synonym_clusters": [
        "*",
        *[
            ("mouse", 1, 1, 2),
            ("mouse", 3, 1, 2),
            ("mouse", 2, 2, 1),
            ("mouse", 4, 4, 1),
        ],
        *(("human", gene_id, gene_id, 1) for gene_id in (1, 2, 3)),
    ],
    "stream_allele_categories": [
        "*",
        (1, "A1", "Abc", LETHAL_AND_VIABLE, 2),
        (3, "A2", "Xyz", ["viable"], 1),
    ],
    "stream_accession_lookup": [
        "entry_id gene_count gene_id partner_genes",
        *[(70, 1, 1, 1), (71, 2, _, _), (74, 1, 1, 2), (76, 1, 2, 1)],
        *((entry_id, 0, _, _) for entry_id in (72, 73, 75, 77)),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("worked-example"), **SOURCE_TABLES)


@pytest.fixture(scope="module")
def results(spark, folder):
    """Yield result futures keyed by job name. The jobs are small, so they run concurrently."""

    def run_job(name):
        return JOBS[name](spark.newSession(), folder).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in EXPECTED_RESULTS}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def release(spark, folder, tmp_path_factory):
    release_dir = str(tmp_path_factory.mktemp("release"))
    release_build(spark, folder, release_dir)
    return Release(release_dir)


def assert_matches_expected(name, result):
    columns, *expected_rows = EXPECTED_RESULTS[name]
    assert_same_rows(
        result if columns == "*" else result.select(columns.split()), expected_rows
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(results, name):
    assert_matches_expected(name, results[name].result())


@pytest.mark.parametrize(
    "name", ["gene_viability_consensus", "allele_identity_conflicts"]
)
def test_change_feed_overlay_preserves_additional_viability_stage(spark, folder, name):
    assert_matches_expected(
        name, JOBS[name](spark, ChangeFeedOverlay(folder)).toArrow()
    )


@pytest.mark.parametrize("name", RELEASE_READERS)
def test_job_returns_same_rows_from_release_and_sources(spark, folder, release, name):
    assert_same_rows(JOBS[name](spark, release), JOBS[name](spark, folder))


def test_fact_sheet_lists_distinct_values_by_heading(spark, release):
    facts_df = JOBS["gene_fact_sheets"](spark, release).filter(
        "entity_id IN (1, 10) AND column_name RLIKE 'pli|cav_category|mgi_start|bin_code'"
    )
    scores_heading = "Constraint scores (gnomAD)"
    viability_heading = "primary / adult viability"
    assert_same_rows(
        facts_df,
        [
            *(
                ("human_gene", 1, scores_heading, 18, "gnp_pli", _, pli)
                for pli in (1.0, math.nan)
            ),
            ("mouse_gene", 1, "", 26, "mg_mgi_start", "100", _),
            *(
                ("mouse_gene", 1, viability_heading, 34, "cav_category", category, _)
                for category in LETHAL_AND_VIABLE
            ),
            ("ortholog", 10, "FUSIL bin categories", 41, "f_bin_code", "CL", _),
        ],
    )


def test_release_lookup_handles_known_unknown_and_shared_identifiers(spark, release):
    def create_request_df(*identifiers):
        rows = [(5, identifier) for identifier in identifiers]
        return spark.createDataFrame(rows, "list_id long, identifier string")

    requests = {
        "mouse_gene": create_request_df("M:2", "M:2", "m:1", None),
        "human_gene": create_request_df("H:3"),
        "ortholog_mapping": create_request_df("H:2", "H:3"),
        "ortholog": create_request_df("9", "09"),
    }
    result_df = look_up_release(spark, release, requests, Catalog.load())
    assert_same_rows(
        result_df.select(
            "route", "identifier", "found", "o_id", "hmf_id", "idg_family"
        ),
        [
            *(
                ("mouse_gene", "M:2", True, ortholog_id, _, "kinase")
                for ortholog_id in (11, 11, 12, 12)
            ),
            *[
                ("mouse_gene", "m:1", False, _, _, _),
                ("human_gene", "H:3", True, _, _, _),
            ],
            ("ortholog_mapping", "H:2", True, 12, 2, _),
            ("ortholog_mapping", "H:3", False, _, _, _),
            *[("ortholog", "9", True, 13, _, _), ("ortholog", "09", False, _, _, _)],
        ],
    )


def test_lookup_rejects_unknown_route_and_missing_identifier_column(spark, release):
    with pytest.raises(CatalogError, match="no route or entity 'rat_gene'"):
        look_up_release(spark, release, {"rat_gene": spark.range(1)}, Catalog.load())
    mapping_df = release.dataset(spark, "ortholog_mapping").drop("hg_hgnc_acc_id")
    with pytest.raises(ValueError, match="no column hg_hgnc_acc_id"):
        look_up_records(mapping_df, Catalog.load(), "ortholog_mapping", spark.range(1))
