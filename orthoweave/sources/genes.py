"""Source projections shared across jobs, with species-agnostic column names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, lit

from orthoweave.functions.text import fold_name, is_non_blank
from orthoweave.operators.columns import union_by_name
from orthoweave.operators.joins import JoinSide, one_side, with_shuffle_hint
from orthoweave.operators.star import StarJoin
from orthoweave.runtime.threads import run_concurrently
from orthoweave.sources.reader import Sources
from orthoweave.sources.registry import HUMAN, MOUSE, SPECIES, Species


def union_per_species(
    sources: Sources, build_fn: Callable[[Species], DataFrame]
) -> DataFrame:
    """Build a DataFrame for each species and union them with a leading ``species`` column."""

    def build_for_species(species: Species) -> DataFrame:
        return build_fn(species).select(lit(species.name).alias("species"), "*")

    return union_by_name(run_concurrently(sources.spark, build_for_species, SPECIES))


def genes(sources: Sources, species: Species) -> DataFrame:
    """Select ``gene_id``, public ``accession``, ``ensembl_gene_acc_id``, ``symbol``, ``name``."""
    return sources.plain(species.genes).selectExpr(
        "id AS gene_id",
        f"{species.accession} AS accession",
        "ensembl_gene_acc_id",
        "symbol",
        "name",
    )


def gene_ids(
    sources: Sources, species: Species, join_key: str | None = None
) -> JoinSide:
    """Return existing gene ids as a join side, aliased to the foreign key used by other tables."""
    join_key = join_key or species.gene_key
    return one_side(
        sources.plain(species.genes).selectExpr(f"id AS {join_key}"), join_key
    )


def synonym_links(sources: Sources, species: Species) -> StarJoin:
    """Start a star join from the relation table's distinct ``(gene_id, synonym_id)`` pairs."""
    links_df = (
        sources.plain(species.links)
        .selectExpr(
            f"{species.gene_key} AS gene_id", f"{species.synonym_key} AS synonym_id"
        )
        .dropna()
    )
    return StarJoin.around(links_df.distinct(), "gene_id", "synonym_id", like=links_df)


def gene_synonyms(sources: Sources, species: Species) -> DataFrame:
    """Return ``gene_id`` and ``synonym`` once for each synonym row linked to an existing gene."""
    synonyms_df = sources.plain(species.synonyms).selectExpr(
        "id AS synonym_id", "synonym"
    )
    return (
        synonym_links(sources, species)
        .attach("gene_id", gene_ids(sources, species, "gene_id"), "inner")
        .attach("synonym_id", one_side(synonyms_df, "synonym_id"), "inner")
        .rows.select("gene_id", "synonym")
    )


def normalize_gene_names(df: DataFrame, text_col: str) -> DataFrame:
    """Select ``gene_id`` and the normalized ``text_col`` as ``name``, dropping blank values."""
    return df.filter(is_non_blank(text_col)).select(
        "gene_id", fold_name(text_col).alias("name")
    )


def ortholog_gene_pairs(sources: Sources) -> StarJoin:
    """Start a star join from distinct non-null ortholog ``(mouse_gene_id, human_gene_id)`` pairs."""
    pairs_df = sources.plain("ortholog").select(MOUSE.gene_key, HUMAN.gene_key).dropna()
    return StarJoin.around(
        pairs_df.distinct(), MOUSE.gene_key, HUMAN.gene_key, like=pairs_df
    )


def viability_tests(sources: Sources) -> DataFrame:
    """Return all tests with their ``stage``. Extracts may have stages besides adult and embryo."""
    return sources.store.viability_tests(sources.spark)


def tested_mouse_genes(sources: Sources) -> DataFrame:
    """Return existing genes with adult tests: ``mouse_gene_id`` and whether any was ``lethal``."""
    tested_df = (
        sources.plain("combined_adult_viability")
        .groupBy("mouse_gene_id")
        .agg(bool_or(col("category").eqNullSafe("lethal")).alias("lethal"))
    )
    return tested_df.join(gene_ids(sources, MOUSE).rows, "mouse_gene_id")


def lethal_mouse_genes(sources: Sources) -> DataFrame:
    """Return the ``mouse_gene_id`` of each existing gene with a 'lethal' adult viability test."""
    viability_df = sources.plain("combined_adult_viability")
    lethal_df = (
        viability_df.filter(col("category") == "lethal")
        .select("mouse_gene_id")
        .distinct()
    )
    return lethal_df.join(
        with_shuffle_hint(gene_ids(sources, MOUSE).rows), "mouse_gene_id"
    )


def human_gene_bins(sources: Sources) -> DataFrame:
    """Return existing human genes assigned to an essentiality bin through an ortholog.

    One row per gene: ``human_gene_id``, ``hgnc_acc_id`` and its distinct ``bin_codes``.
    """
    bins_df = sources.plain("fusil").select("id", "ortholog_id", "bin_code").dropna()
    orthologs_df = sources.plain("ortholog").selectExpr(
        "id AS ortholog_id", "human_gene_id"
    )
    accessions_df = sources.plain("human_gene").selectExpr(
        "id AS human_gene_id", "hgnc_acc_id"
    )
    return (
        StarJoin.around(bins_df, "id")
        .attach("ortholog_id", one_side(orthologs_df, "ortholog_id"), "inner")
        .rows.groupBy("human_gene_id")
        .agg(collect_set("bin_code").alias("bin_codes"))
        .join(accessions_df, "human_gene_id")
    )
