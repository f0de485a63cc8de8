"""DuckDB SQL definitions of the sources, over views named after the extract tables.

Every package has a module like this one. It defines the expected output of the package's jobs in
simple SQL that is not optimized for scale, and the tests use it as the reference implementation.
"""


def _prefixed_subquery(prefix: str, columns: str, from_clause: str) -> str:
    subquery = f"(SELECT {columns} FROM {from_clause})"
    return f"(SELECT COLUMNS('.*') AS '{prefix}_\\0' FROM {subquery}) AS {prefix}"


def _annotation_subquery(prefix: str, provider: str, extra_columns: str = "") -> str:
    from_clause = f"human_annotation WHERE provider = '{provider}'"
    return _prefixed_subquery(
        prefix, f"id, human_gene_id, {extra_columns}", from_clause
    )


_VIABILITY_COLUMNS = "id, mouse_gene_id, allele_accession_id, allele_symbol, category"

O = _prefixed_subquery("o", "*", "ortholog")
F = _prefixed_subquery("f", "*", "fusil")
MG = _prefixed_subquery("mg", "*", "mouse_gene")
HG = _prefixed_subquery("hg", "*", "human_gene")
GNP = _prefixed_subquery("gnp", "*", "gnomad_plof")
CAV = _prefixed_subquery("cav", _VIABILITY_COLUMNS, "viability WHERE stage = 'adult'")
IEV = _prefixed_subquery("iev", _VIABILITY_COLUMNS, "viability WHERE stage = 'embryo'")
AGE = _annotation_subquery("age", "achilles_gene_effect", "mean_gene_effect")
CLIN = _annotation_subquery("clin", "clingen", "haploinsufficiency, triplosensitivity")
HGNC = _annotation_subquery("hgnc", "hgnc_gene", "location_sortable, locus_group")
IDG = _annotation_subquery("idg", "idg", "family, tdl")
PHAROS = _annotation_subquery("pharos", "pharos")
MGS = _prefixed_subquery(
    "mgs",
    "id, synonym, gene_acc_id AS mgi_gene_acc_id",
    "gene_synonym WHERE species = 'mouse'",
)
HGS = _prefixed_subquery(
    "hgs",
    "id, synonym, gene_acc_id AS hgnc_acc_id",
    "gene_synonym WHERE species = 'human'",
)
MGSR = _prefixed_subquery(
    "mgsr",
    "gene_id AS mouse_gene_id, synonym_id AS mouse_gene_synonym_id",
    "gene_synonym_relation WHERE species = 'mouse'",
)
HGSR = _prefixed_subquery(
    "hgsr",
    "gene_id AS human_gene_id, synonym_id AS human_gene_synonym_id",
    "gene_synonym_relation WHERE species = 'human'",
)
MMF = _prefixed_subquery(
    "mmf", "id, gene_id AS mouse_gene_id", "mapping_filter WHERE species = 'mouse'"
)
HMF = _prefixed_subquery(
    "hmf", "id, gene_id AS human_gene_id", "mapping_filter WHERE species = 'human'"
)

TABLES_BY_PREFIX = {
    table.rpartition(" ")[2]: table
    for table in (
        *(O, F, MG, CAV, IEV, MGS, MGSR, MMF),
        *(HG, GNP, AGE, CLIN, HGNC, IDG, PHAROS, HGS, HGSR, HMF),
    )
}

GENES = """(
    SELECT 'mouse' AS species, id AS gene_id, mgi_gene_acc_id AS accession, ensembl_gene_acc_id,
           symbol, name
    FROM mouse_gene
    UNION ALL
    SELECT 'human', id, hgnc_acc_id, ensembl_gene_acc_id, symbol, name FROM human_gene
)"""

GENE_SYNONYMS = f"""(
    SELECT g.species, g.gene_id, s.id AS synonym_id, s.synonym
    FROM {GENES} g
    JOIN gene_synonym_relation r USING (species, gene_id)
    JOIN gene_synonym s ON s.species = r.species AND s.id = r.synonym_id
)"""

HUMAN_GENE_BINS = """(
    SELECT DISTINCT h.id AS human_gene_id, h.hgnc_acc_id, f.bin_code
    FROM fusil f
    JOIN ortholog o ON o.id = f.ortholog_id
    JOIN human_gene h ON h.id = o.human_gene_id
    WHERE f.bin_code IS NOT NULL
)"""

LETHAL_MOUSE_GENES = """(
    SELECT id FROM mouse_gene
    WHERE id IN (SELECT mouse_gene_id FROM viability WHERE stage = 'adult' AND category = 'lethal')
)"""

CALL_METHODS = """(
    SELECT DISTINCT id, lower(trim(item, ' ')) AS method
    FROM (SELECT id, unnest(string_split(support, ',')) AS item FROM ortholog)
    WHERE trim(item, ' ') <> ''
)"""

GENE_LIST_ENTRIES = "(SELECT DISTINCT * FROM gene_list_entry)"


def normalize_text(expr: str) -> str:
    """Return SQL that trims spaces from ``expr``, lowercases it and maps empty strings to null."""
    return f"nullif(lower(trim({expr}, ' ')), '')"


def collect_text_set(expr: str) -> str:
    """Return a SQL aggregate of the sorted, distinct non-null strings; an empty list if none."""
    return f"coalesce(list_sort(list_distinct(list({expr}))), [])"


_SPLIT_KEYS = {"mgsr": "mgsr_mouse_gene_id", "hgsr": "hgsr_human_gene_id"}

SOURCE_LANDING = " UNION ALL ".join(f"""
    SELECT '{prefix}_' AS prefix, count(*) AS row_count, min(k) AS min_key, max(k) AS max_key,
           count(*) FILTER (k IS NULL OR k < 0 OR k > 999999) AS outside_rows
    FROM (SELECT {_SPLIT_KEYS.get(prefix, f"{prefix}_id")} AS k FROM {table})
    """ for prefix, table in TABLES_BY_PREFIX.items())
