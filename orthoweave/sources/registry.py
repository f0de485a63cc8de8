"""Registry of sources, their column prefixes and their mappings to extract tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class SourceSpec:
    """Metadata for one source table in the gene database.

    In an extract folder, sources with similar schemas share the table ``extract``. ``selector`` is
    the ``(column, value)`` filter for this source's rows in that table. ``columns`` maps source
    columns to extract columns and is empty if they are identical. ``split_key`` is the integer
    partition column for parallel reads, which is ``id`` if the table has one.
    """

    name: str
    prefix: str
    extract: str
    selector: tuple[str, str] | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    split_key: str = "id"

    @property
    def has_id(self) -> bool:
        return self.split_key == "id"


@dataclass(frozen=True)
class Species:
    """Species-specific table and column names."""

    name: str
    accession: str

    @property
    def genes(self) -> str:
        return f"{self.name}_gene"

    @property
    def synonyms(self) -> str:
        return f"{self.name}_gene_synonym"

    @property
    def links(self) -> str:
        return f"{self.name}_gene_synonym_relation"

    @property
    def filters(self) -> str:
        return f"{self.name}_mapping_filter"

    @property
    def gene_key(self) -> str:
        return f"{self.name}_gene_id"

    @property
    def synonym_key(self) -> str:
        return f"{self.name}_gene_synonym_id"

    @property
    def other(self) -> Species:
        return HUMAN if self == MOUSE else MOUSE


MOUSE = Species("mouse", accession="mgi_gene_acc_id")
HUMAN = Species("human", accession="hgnc_acc_id")
SPECIES = (MOUSE, HUMAN)

HUMAN_EVIDENCE_SOURCES = (
    "achilles_gene_effect",
    "clingen",
    "gnomad_plof",
    "hgnc_gene",
    "idg",
    "pharos",
)

CONSTRAINT_SCORES = (
    "oe_lof",
    "oe_lof_lower",
    "oe_lof_upper",
    "oe_mis",
    "oe_mis_lower",
    "oe_mis_upper",
    "oe_syn",
    "oe_syn_lower",
    "oe_syn_upper",
    "pli",
)


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _viability_spec(name: str, prefix: str, stage: str) -> SourceSpec:
    columns = _identity_mapping(
        "id", "mouse_gene_id", "allele_accession_id", "allele_symbol", "category"
    )
    return SourceSpec(name, prefix, "viability", ("stage", stage), columns)


def _annotation_spec(provider: str, prefix: str, *annotation_cols: str) -> SourceSpec:
    columns = _identity_mapping("id", "human_gene_id", *annotation_cols)
    return SourceSpec(
        provider, prefix, "human_annotation", ("provider", provider), columns
    )


def _synonyms(species: Species, prefix: str) -> SourceSpec:
    columns = {**_identity_mapping("id", "synonym"), species.accession: "gene_acc_id"}
    return SourceSpec(
        species.synonyms, prefix, "gene_synonym", ("species", species.name), columns
    )


def _links(species: Species, prefix: str) -> SourceSpec:
    columns = {species.gene_key: "gene_id", species.synonym_key: "synonym_id"}
    selector = ("species", species.name)
    return SourceSpec(
        species.links,
        prefix,
        "gene_synonym_relation",
        selector,
        columns,
        species.gene_key,
    )


def _mapping_filter_spec(species: Species, prefix: str) -> SourceSpec:
    columns = {"id": "id", species.gene_key: "gene_id"}
    return SourceSpec(
        species.filters, prefix, "mapping_filter", ("species", species.name), columns
    )


# Names match the database tables. Downstream consumers depend on the column prefixes.
SOURCES: Mapping[str, SourceSpec] = {
    spec.name: spec
    for spec in (
        SourceSpec("ortholog", "o_", "ortholog"),
        SourceSpec("fusil", "f_", "fusil"),
        SourceSpec("mouse_gene", "mg_", "mouse_gene"),
        _viability_spec("combined_adult_viability", "cav_", "adult"),
        _viability_spec("embryo_viability", "iev_", "embryo"),
        _synonyms(MOUSE, "mgs_"),
        _links(MOUSE, "mgsr_"),
        _mapping_filter_spec(MOUSE, "mmf_"),
        SourceSpec("human_gene", "hg_", "human_gene"),
        SourceSpec("gnomad_plof", "gnp_", "gnomad_plof"),
        _annotation_spec("achilles_gene_effect", "age_", "mean_gene_effect"),
        _annotation_spec("clingen", "clin_", "haploinsufficiency", "triplosensitivity"),
        _annotation_spec("hgnc_gene", "hgnc_", "location_sortable", "locus_group"),
        _annotation_spec("idg", "idg_", "family", "tdl"),
        _annotation_spec("pharos", "pharos_"),
        _synonyms(HUMAN, "hgs_"),
        _links(HUMAN, "hgsr_"),
        _mapping_filter_spec(HUMAN, "hmf_"),
    )
}

# Incremental feeds delivered alongside the sources. Not part of a release; may contain duplicates.
FEEDS: Mapping[str, SourceSpec] = {
    spec.name: spec
    for spec in (
        SourceSpec("gene_list_entry", "gle_", "gene_list_entry", split_key="entry_id"),
        SourceSpec("ortholog_change", "oc_", "ortholog_change", split_key="change_id"),
    )
}


def get_source_spec(name: str) -> SourceSpec:
    """Look up a source or feed by name. If unknown, raise ValueError listing the valid names."""
    specs = {**SOURCES, **FEEDS}
    if name not in specs:
        raise ValueError(f"Unknown source {name!r}; the sources are {', '.join(specs)}")
    return specs[name]


def prefixed_column(source: str, column: str) -> str:
    """Return the prefixed name of a source column, as used in the output datasets."""
    return get_source_spec(source).prefix + column
