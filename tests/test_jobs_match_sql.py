"""Check every job that has an exact expected result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orthoweave.analysis import genome, orthologs, scores, viability
from orthoweave.analysis import sql as analysis_sql
from orthoweave.catalog import build, fact_sheets
from orthoweave.catalog import sql as catalog_sql
from orthoweave.changes import history, merge, outdated, pending, release_notes
from orthoweave.changes import sql as changes_sql
from orthoweave.graphs import families, synonyms
from orthoweave.graphs import sql as graphs_sql
from orthoweave.lookups import accessions, enrichment, terms
from orthoweave.lookups import sql as lookups_sql
from orthoweave.plans import flat, mapping, release, wide
from orthoweave.plans import sql as plans_sql
from orthoweave.quality import calls, coverage, identifiers, keys, preview, verification
from orthoweave.quality import sql as quality_sql
from orthoweave.runtime.session import session_settings
from orthoweave.search import documents, export, facets, postings
from orthoweave.search import sql as search_sql
from orthoweave.sources import landing
from orthoweave.sources import sql as sources_sql
from orthoweave.streaming import alleles, lookups, mapping_updates
from orthoweave.streaming import sql as streaming_sql
from tests.comparison import assert_matches_sql
from tests.conftest import AT_SCALE_SETTINGS

SQL_BY_JOB = {
    release.release_build: plans_sql.RELEASE_SUMMARY,
    release.release_build_limited: plans_sql.TRIAL_RELEASE_SIZES,
    release.gene_records_publish: plans_sql.GENE_RECORDS,
    release.ortholog_mapping_publish: plans_sql.ORTHOLOG_MAPPING,
    preview.dataset_preview: plans_sql.MOUSE_GENE_PREVIEW,
    landing.source_landing: sources_sql.SOURCE_LANDING,
    wide.ortholog_calls: plans_sql.ORTHOLOG_CALLS,
    wide.mouse_gene_wide: plans_sql.MOUSE_GENE_WIDE,
    wide.human_gene_wide: plans_sql.HUMAN_GENE_WIDE,
    wide.ortholog_mouse_wide: plans_sql.ORTHOLOG_MOUSE_WIDE,
    wide.ortholog_human_wide: plans_sql.ORTHOLOG_HUMAN_WIDE,
    mapping.mouse_mapping: plans_sql.MOUSE_MAPPING,
    mapping.human_mapping: plans_sql.HUMAN_MAPPING,
    mapping.ortholog_mouse_mapping: plans_sql.ORTHOLOG_MOUSE_MAPPING,
    mapping.ortholog_human_mapping: plans_sql.ORTHOLOG_HUMAN_MAPPING,
    mapping.ortholog_mapping_by_owner: plans_sql.ORTHOLOG_MAPPING_BY_OWNER,
    mapping.ortholog_mapping_flat: plans_sql.ORTHOLOG_MAPPING_FLAT,
    flat.mouse_gene_flat: plans_sql.MOUSE_GENE_FLAT,
    flat.human_gene_flat: plans_sql.HUMAN_GENE_FLAT,
    build.gene_records_display: catalog_sql.GENE_RECORDS_DISPLAY,
    fact_sheets.gene_fact_sheets: catalog_sql.GENE_FACT_SHEETS,
    build.catalog_mouse_build: catalog_sql.MOUSE_TESTS,
    build.catalog_mapping_build: catalog_sql.ORTHOLOG_EVIDENCE,
    export.gene_records_csv_export: plans_sql.GENE_RECORDS,
    documents.mouse_gene_documents: search_sql.MOUSE_GENE_DOCUMENTS,
    facets.facet_counts: search_sql.FACET_COUNTS,
    postings.gene_name_postings: search_sql.GENE_NAME_POSTINGS,
    accessions.lookup_mouse_accessions: lookups_sql.MOUSE_ACCESSION_ANSWERS,
    accessions.lookup_human_accessions: lookups_sql.HUMAN_ACCESSION_ANSWERS,
    accessions.list_ortholog_translation: lookups_sql.ORTHOLOG_TRANSLATIONS,
    terms.list_term_resolution: lookups_sql.TERM_RESOLUTION,
    terms.list_resolution_summary: lookups_sql.RESOLUTION_SUMMARY,
    terms.list_term_suggestions: lookups_sql.TERM_SUGGESTIONS,
    terms.ambiguous_gene_names: lookups_sql.AMBIGUOUS_GENE_NAMES,
    enrichment.list_bin_enrichment: lookups_sql.BIN_ENRICHMENT,
    keys.foreign_key_audit: quality_sql.FOREIGN_KEY_AUDIT,
    keys.dangling_keys: quality_sql.DANGLING_KEYS,
    keys.join_key_disagreements: quality_sql.JOIN_KEY_DISAGREEMENTS,
    calls.ortholog_validation: quality_sql.ORTHOLOG_VALIDATION_RESULTS,
    calls.stale_best_match_flags: quality_sql.STALE_BEST_MATCH_FLAGS,
    calls.record_fanout_forecast: quality_sql.RECORD_FANOUT,
    coverage.evidence_coverage: quality_sql.EVIDENCE_COVERAGE,
    identifiers.duplicate_public_ids: quality_sql.DUPLICATE_PUBLIC_IDS,
    identifiers.allele_identity_conflicts: quality_sql.ALLELE_IDENTITY_CONFLICTS,
    identifiers.synonym_route_differences: quality_sql.SYNONYM_ROUTE_DIFFERENCES,
    verification.release_build_verified: quality_sql.EXPECTED_RELEASE_CHECKS,
    orthologs.ortholog_cardinality: analysis_sql.ORTHOLOG_CARDINALITY,
    orthologs.reciprocal_best_orthologs: analysis_sql.RECIPROCAL_BEST_ORTHOLOGS,
    orthologs.support_method_agreement: analysis_sql.SUPPORT_METHOD_AGREEMENT,
    viability.gene_viability_consensus: analysis_sql.GENE_VIABILITY_CONSENSUS,
    viability.candidate_gene_ranking: analysis_sql.CANDIDATE_GENE_RANKING,
    viability.drug_target_lethality_rollup: analysis_sql.DRUG_TARGET_LETHALITY_ROLLUP,
    scores.scores_by_bin: analysis_sql.SCORES_BY_BIN,
    genome.overlapping_genes: analysis_sql.OVERLAPPING_GENES,
    genome.synteny_runs: analysis_sql.SYNTENY_RUNS,
    merge.ortholog_merge: changes_sql.MERGED_ORTHOLOGS,
    pending.next_release_build: changes_sql.NEXT_RELEASE_SUMMARY,
    history.ortholog_history: changes_sql.ORTHOLOG_HISTORY,
    outdated.outdated_list_answers: changes_sql.OUTDATED_LIST_ANSWERS,
    release_notes.mapping_release_diff: changes_sql.MAPPING_RELEASE_DIFF,
    mapping_updates.stream_mapping_upsert: streaming_sql.CURRENT_MAPPING,
    alleles.stream_allele_categories: streaming_sql.ALLELE_CATEGORIES,
    lookups.stream_accession_lookup: streaming_sql.ACCESSION_LOOKUP_RESULTS,
    lookups.stream_daily_lookup_counts: streaming_sql.DAILY_LOOKUP_COUNTS,
    families.ortholog_groups: graphs_sql.ORTHOLOG_GROUPS,
    families.lethal_evidence_distance: graphs_sql.LETHAL_EVIDENCE_DISTANCE,
    synonyms.synonym_clusters: graphs_sql.SYNONYM_CLUSTERS,
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def runs(request, spark):
    """Yield an extracts folder and a future for each selected job running on it.

    Small jobs leave most cores idle, so they run concurrently, each in its own session. The
    edge-case ("odd") extracts use ``AT_SCALE_SETTINGS`` to exercise the large-table code paths.
    """
    folder = request.getfixturevalue(f"{request.param}_extracts")
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]

    def run_job(job):
        session = spark.newSession()
        with session_settings(
            session, AT_SCALE_SETTINGS if request.param == "odd" else {}
        ):
            return job(session, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    jobs = [case["job"] for case in cases if case["runs"] == request.param]
    yield folder, {job: pool.submit(run_job, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(runs, job):
    folder, futures = runs
    assert_matches_sql(futures[job].result(), folder, SQL_BY_JOB[job])
