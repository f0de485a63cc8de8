"""DuckDB reference queries for the data quality checks."""

from orthoweave.plans.sql import GENE_RECORDS, HUMAN_GENE_WIDE, MOUSE_GENE_WIDE
from orthoweave.sources import sql as s

_FOREIGN_KEY_TARGETS = {
    **{
        f"{prefix}_mouse_gene_id": "mg"
        for prefix in ("o", "f", "cav", "iev", "mgsr", "mmf")
    },
    **{
        f"{prefix}_human_gene_id": "hg"
        for prefix in (
            "o",
            "gnp",
            "age",
            "clin",
            "hgnc",
            "idg",
            "pharos",
            "hgsr",
            "hmf",
        )
    },
    "f_ortholog_id": "o",
    "mgsr_mouse_gene_synonym_id": "mgs",
    "hgsr_human_gene_synonym_id": "hgs",
}


def _key_values_sql(column: str) -> str:
    return f"(SELECT {column} AS k FROM {s.TABLES_BY_PREFIX[column.partition('_')[0]]})"


FOREIGN_KEY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{column}' AS reference, count(*) AS row_count, count(*) - count(k) AS null_rows,
           count(k) FILTER ({target}_id IS NULL) AS orphan_rows,
           count(DISTINCT k) FILTER ({target}_id IS NULL) AS orphan_keys,
           coalesce(max(sharing), 0) AS max_rows_per_key
    FROM (SELECT k, count(k) OVER (PARTITION BY k) AS sharing FROM {_key_values_sql(column)})
    LEFT JOIN {s.TABLES_BY_PREFIX[target]} ON k = {target}_id
    """ for column, target in _FOREIGN_KEY_TARGETS.items())

DANGLING_KEYS = " UNION ALL ".join(f"""
    SELECT '{column}' AS reference, k AS key_value, count(*) AS row_count
    FROM {_key_values_sql(column)} ANTI JOIN {s.TABLES_BY_PREFIX[target]} ON k = {target}_id
    WHERE k IS NOT NULL GROUP BY k
    """ for column, target in _FOREIGN_KEY_TARGETS.items())

# Exact row counts per key, which hot_join_keys approximates.
ROWS_PER_JOIN_KEY = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS reference, k AS key_value, total_rows, count(*) AS row_count
    FROM (SELECT k, count(*) OVER () AS total_rows FROM {_key_values_sql(column)} WHERE k IS NOT NULL)
    GROUP BY k, total_rows
    """
    for column in _FOREIGN_KEY_TARGETS
    if column.startswith(("cav_", "o_", "mgsr_", "hgsr_"))
)

JOIN_KEY_DISAGREEMENTS = f"""
SELECT * FROM (
    SELECT 'f_' AS prefix, f_id AS row_id, f_mouse_gene_id AS owner_gene_id,
           o_mouse_gene_id AS other_gene_id
    FROM {s.F} LEFT JOIN {s.O} ON o_id = f_ortholog_id
    UNION ALL SELECT 'mmf_', mmf_id, mmf_mouse_gene_id, mmf_id FROM {s.MMF}
    UNION ALL SELECT 'hmf_', hmf_id, hmf_human_gene_id, hmf_id FROM {s.HMF}
    UNION ALL SELECT 'idg_', idg_id, idg_human_gene_id, idg_id FROM {s.IDG}
) WHERE owner_gene_id IS DISTINCT FROM other_gene_id
"""

ORTHOLOG_VALIDATION_RESULTS = f"""
SELECT ortholog_id, problems = [] AS valid, problems
FROM (
    SELECT o.id AS ortholog_id, [problem FOR problem IN [
        if(m.id IS NULL, 'no_mouse_gene', NULL),
        if(h.id IS NULL, 'no_human_gene', NULL),
        if(o.mouse_gene_id IS NOT NULL AND o.human_gene_id IS NOT NULL
           AND o.id > min(o.id) OVER (PARTITION BY o.mouse_gene_id, o.human_gene_id),
           'repeated_pair', NULL),
        if(support_count IS DISTINCT FROM coalesce(methods, 0), 'bad_support_count', NULL)
    ] IF problem IS NOT NULL] AS problems
    FROM ortholog o
    LEFT JOIN mouse_gene m ON m.id = o.mouse_gene_id
    LEFT JOIN human_gene h ON h.id = o.human_gene_id
    LEFT JOIN (SELECT id, count(*) AS methods FROM {s.CALL_METHODS} GROUP BY id) c ON c.id = o.id
)
"""

STALE_BEST_MATCH_FLAGS = " UNION ALL ".join(
    f"""
    SELECT id AS ortholog_id, '{flag}' AS flag,
           if(support_count < best_support, 'outranked', 'unflagged') AS problem,
           {gene_key} AS gene_id, support_count, best_support
    FROM (
        SELECT *, max(support_count) OVER (PARTITION BY {gene_key}) AS best_support,
               count(*) FILTER ({flag} = 'max') OVER (PARTITION BY {gene_key}, support_count) AS flags
        FROM ortholog WHERE {gene_key} IS NOT NULL AND support_count IS NOT NULL
    )
    WHERE if(support_count < best_support, {flag} = 'max', flags = 0)
    """
    for flag, gene_key in (
        ("is_max_mouse_to_human", "mouse_gene_id"),
        ("is_max_human_to_mouse", "human_gene_id"),
    )
)

RECORD_FANOUT = f"""
SELECT id AS ortholog_id, coalesce(b.n, 0) AS bin_rows, coalesce(m.n, 0) AS mouse_rows,
       coalesce(h.n, 0) AS human_rows, r.n AS record_rows
FROM ortholog
LEFT JOIN (SELECT ortholog_id AS k, count(*) AS n FROM fusil GROUP BY k) b ON b.k = id
LEFT JOIN (SELECT mg_id, count(*) AS n FROM ({MOUSE_GENE_WIDE}) GROUP BY ALL) m
    ON mg_id = mouse_gene_id
LEFT JOIN (SELECT hg_id, count(*) AS n FROM ({HUMAN_GENE_WIDE}) GROUP BY ALL) h
    ON hg_id = human_gene_id
LEFT JOIN (SELECT o_id, count(*) AS n FROM ({GENE_RECORDS}) GROUP BY ALL) r ON o_id = id
"""

_COVERAGE_FLAGS = ", ".join(
    f"coalesce(id IN {_key_values_sql(f'{prefix}_human_gene_id')}, false) AS has_{name}"
    for prefix, name in [("o", "ortholog")]
    + [(prefix, prefix) for prefix in ("gnp", "age", "clin", "hgnc", "idg", "pharos")]
)

EVIDENCE_COVERAGE = f"""
SELECT *, genes / sum(genes) OVER () AS share
FROM (SELECT *, count(*) AS genes FROM (SELECT {_COVERAGE_FLAGS} FROM human_gene) GROUP BY ALL)
"""

DUPLICATE_PUBLIC_IDS = " UNION ALL ".join(
    f"""
    SELECT '{species}' AS species, '{column}' AS column_name, {column} AS identifier,
           count(*) AS genes, min(id) AS first_gene_id, max(id) AS last_gene_id,
           count(DISTINCT symbol) AS symbols
    FROM {species}_gene WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1
    """
    for species, accession in (("mouse", "mgi_gene_acc_id"), ("human", "hgnc_acc_id"))
    for column in (accession, "ensembl_gene_acc_id")
)

ALLELE_IDENTITY_CONFLICTS = """
SELECT allele_accession_id, count(DISTINCT mouse_gene_id) AS genes,
       count(DISTINCT allele_symbol) AS symbols, min(mouse_gene_id) AS first_gene_id,
       max(mouse_gene_id) AS last_gene_id, count(*) AS tests
FROM viability WHERE allele_accession_id IS NOT NULL GROUP BY ALL HAVING genes > 1 OR symbols > 1
"""

SYNONYM_ROUTE_DIFFERENCES = f"""
WITH related AS {s.GENE_SYNONYMS}, coined AS (
    SELECT g.species, g.gene_id, n.id AS synonym_id, n.synonym
    FROM {s.GENES} g JOIN gene_synonym n ON n.species = g.species AND gene_acc_id = accession
)
SELECT species, gene_id, synonym_id, 'relation' AS route, synonym
FROM (FROM related EXCEPT FROM coined)
UNION ALL
SELECT species, gene_id, synonym_id, 'accession', synonym FROM (FROM coined EXCEPT FROM related)
"""

EXPECTED_RELEASE_CHECKS = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{source}' AS source, count(*) AS ids, 0::BIGINT AS missing,
           0::BIGINT AS unexpected, 0::BIGINT AS miscounted
    FROM {source}
    """
    for dataset, sources in (
        ("gene_records", ("ortholog", "fusil", "mouse_gene", "human_gene")),
        ("ortholog_mapping", ("ortholog",)),
    )
    for source in sources
)
