"""Registry of jobs by name, grouped by output type.

Every job takes a session and an origin and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from orthoweave.analysis import genome, orthologs, scores, viability
from orthoweave.catalog import build, fact_sheets
from orthoweave.changes import history, merge, outdated, pending, release_notes
from orthoweave.graphs import families, synonyms
from orthoweave.lookups import accessions, enrichment, terms
from orthoweave.models import clusters, predictions
from orthoweave.plans import flat, mapping, release, wide
from orthoweave.quality import calls, coverage, identifiers, keys, profile, verification
from orthoweave.search import collection, documents, export, facets, postings
from orthoweave.sources import landing, read_ranges
from orthoweave.streaming import alleles, lookups, mapping_updates

Job = Callable[..., DataFrame]


def _index_by_name(*jobs: Job) -> dict[str, Job]:
    return {job.__name__: job for job in jobs}


# Jobs that write their own output under the path passed as their third argument.
PUBLISHERS = _index_by_name(
    release.release_build,
    release.release_build_limited,
    verification.release_build_verified,
    release.gene_records_publish,
    release.ortholog_mapping_publish,
    landing.source_landing,
    collection.search_index_load,
    export.gene_records_csv_export,
    documents.mouse_gene_documents,
    calls.ortholog_validation,
    merge.ortholog_merge,
    pending.next_release_build,
)

# Jobs that maintain a table and checkpoint in the directory passed as their third argument.
STREAMS = _index_by_name(
    mapping_updates.stream_mapping_upsert,
    alleles.stream_allele_categories,
    lookups.stream_accession_lookup,
    lookups.stream_daily_lookup_counts,
)

# Jobs that only return a DataFrame.
REPORTS = _index_by_name(
    wide.ortholog_calls,
    wide.mouse_gene_wide,
    wide.human_gene_wide,
    wide.ortholog_mouse_wide,
    wide.ortholog_human_wide,
    mapping.mouse_mapping,
    mapping.human_mapping,
    mapping.ortholog_mouse_mapping,
    mapping.ortholog_human_mapping,
    mapping.ortholog_mapping_by_owner,
    mapping.ortholog_mapping_flat,
    flat.mouse_gene_flat,
    flat.human_gene_flat,
    build.gene_records_display,
    fact_sheets.gene_fact_sheets,
    build.catalog_mouse_build,
    build.catalog_mapping_build,
    read_ranges.balanced_read_ranges,
    facets.facet_counts,
    postings.gene_name_postings,
    accessions.lookup_mouse_accessions,
    accessions.lookup_human_accessions,
    accessions.list_ortholog_translation,
    terms.list_term_resolution,
    terms.list_resolution_summary,
    terms.list_term_suggestions,
    terms.ambiguous_gene_names,
    enrichment.list_bin_enrichment,
    keys.foreign_key_audit,
    keys.dangling_keys,
    keys.hot_join_keys,
    keys.join_key_disagreements,
    calls.stale_best_match_flags,
    calls.record_fanout_forecast,
    coverage.evidence_coverage,
    identifiers.duplicate_public_ids,
    identifiers.allele_identity_conflicts,
    identifiers.synonym_route_differences,
    profile.record_column_profile,
    orthologs.ortholog_cardinality,
    orthologs.reciprocal_best_orthologs,
    orthologs.support_method_agreement,
    viability.gene_viability_consensus,
    viability.candidate_gene_ranking,
    viability.drug_target_lethality_rollup,
    scores.scores_by_bin,
    scores.score_quantiles,
    genome.overlapping_genes,
    genome.synteny_runs,
    history.ortholog_history,
    outdated.outdated_list_answers,
    release_notes.mapping_release_diff,
    families.ortholog_groups,
    families.lethal_evidence_distance,
    synonyms.synonym_clusters,
    predictions.lethality_prediction,
    predictions.bin_prediction,
    predictions.gene_effect_imputation,
    clusters.constraint_clusters,
)

# Jobs that take the wide records as input, so they can also read a published release.
RELEASE_READERS = _index_by_name(
    build.gene_records_display,
    fact_sheets.gene_fact_sheets,
    collection.search_index_load,
    export.gene_records_csv_export,
    facets.facet_counts,
    profile.record_column_profile,
)

# Maps each incremental job to the function that reads its current rows from its state directory.
CURRENT_STATE_READERS = {
    "ortholog_merge": merge.current_orthologs,
    "stream_mapping_upsert": mapping_updates.current_mapping,
    "stream_allele_categories": alleles.current_allele_categories,
    "stream_accession_lookup": lookups.current_accession_answers,
    "stream_daily_lookup_counts": lookups.current_daily_lookup_counts,
}
