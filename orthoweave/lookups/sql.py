"""DuckDB reference queries for the lookup jobs."""

from orthoweave.catalog.sql import HUMAN_DISPLAY_COLUMNS, MOUSE_DISPLAY_COLUMNS
from orthoweave.plans.sql import (
    MOUSE_GENE_WIDE,
    HUMAN_GENES_WITH_SYNONYMS,
    human_evidence_joins_sql,
)
from orthoweave.sources import sql as s

MOUSE_ACCESSION_ANSWERS = f"""
SELECT entry_id, list_id, term, mg_id, cav_allele_accession_id, {MOUSE_DISPLAY_COLUMNS}
FROM {s.GENE_LIST_ENTRIES} LEFT JOIN ({MOUSE_GENE_WIDE}) ON term = mg_mgi_gene_acc_id
WHERE species = 'mouse'
"""

HUMAN_ACCESSION_ANSWERS = f"""
SELECT entry_id, list_id, term, hg_id, {HUMAN_DISPLAY_COLUMNS}
FROM {s.GENE_LIST_ENTRIES} LEFT JOIN {HUMAN_GENES_WITH_SYNONYMS} ON term = hg_hgnc_acc_id
{human_evidence_joins_sql("hgnc", "age", "gnp", "clin", "idg")}
WHERE species = 'human'
"""

ORTHOLOG_TRANSLATIONS = f"""
WITH directed AS (
    SELECT id, category, support_count, 'mouse' AS species, mouse_gene_id AS gene_id,
           'human' AS target_species, human_gene_id AS target_id
    FROM ortholog
    UNION ALL
    SELECT id, category, support_count, 'human', human_gene_id, 'mouse', mouse_gene_id FROM ortholog
), translations AS (
    SELECT d.species, own.accession AS term, d.id AS ortholog_id, category, support_count,
           target.accession AS target_accession, target.symbol AS target_symbol
    FROM directed d
    JOIN {s.GENES} own USING (species, gene_id)
    LEFT JOIN {s.GENES} target ON target.species = target_species AND target.gene_id = target_id
)
SELECT entry_id, list_id, species, term, translations.* EXCLUDE (species, term)
FROM {s.GENE_LIST_ENTRIES} LEFT JOIN translations USING (species, term)
WHERE species IN ('mouse', 'human')
"""

TERM_RESOLUTION = f"""
WITH names AS (
    SELECT species, gene_id, 1 AS level, unnest([accession, ensembl_gene_acc_id]) AS text
    FROM {s.GENES}
    UNION ALL SELECT species, gene_id, 2, symbol FROM {s.GENES}
    UNION ALL SELECT species, gene_id, 3, synonym FROM {s.GENE_SYNONYMS}
), levels AS (
    SELECT species, {s.normalize_text("text")} AS name, level, count(DISTINCT gene_id) AS genes,
           min(gene_id) AS gene
    FROM names GROUP BY ALL
), best AS (
    SELECT * FROM levels QUALIFY level = min(level) OVER (PARTITION BY species, name)
)
SELECT entry_id, list_id, coalesce(['accession', 'symbol', 'synonym'][level], 'none') AS matched_by,
       coalesce(genes, 0) AS gene_count, if(genes = 1, gene, NULL) AS gene_id
FROM {s.GENE_LIST_ENTRIES} e LEFT JOIN best ON best.species = e.species AND name = {s.normalize_text("term")}
"""

RESOLUTION_SUMMARY = f"""
SELECT list_id, count(*) AS lines, count(gene_id) AS resolved,
       count(gene_id) FILTER (matched_by = 'synonym') AS by_synonym,
       count(*) FILTER (gene_count > 1) AS ambiguous,
       count(*) FILTER (matched_by = 'none') AS "unknown"
FROM ({TERM_RESOLUTION}) GROUP BY list_id
"""

# Two strings are one edit apart if masking the same position in both makes them equal: a code
# point in each (substitution), or a code point and a gap in the shorter one (insertion or deletion).
_MASKED_VARIANTS_SQL = """
    unnest(list_concat(
        [[text[:i - 1], text[i + 1:]] FOR i IN range(1, length(text) + 1)],
        [[text[:i], text[i + 1:]] FOR i IN range(0, length(text) + 1)]
    )) AS masked
"""

TERM_SUGGESTIONS = f"""
WITH symbols AS (
    SELECT species, {s.normalize_text("symbol")} AS text, count(*) AS genes FROM {s.GENES} GROUP BY ALL
), terms AS (
    SELECT species, {s.normalize_text("term")} AS text, count(*) AS entries FROM {s.GENE_LIST_ENTRIES} GROUP BY ALL
), unknown_terms AS (
    SELECT * FROM terms ANTI JOIN symbols USING (species, text)
    WHERE length(text) <= (SELECT max(length(text)) + 1 FROM symbols)
)
SELECT DISTINCT species, t.text AS term, g.text AS suggestion, entries, genes
FROM (SELECT *, {_MASKED_VARIANTS_SQL} FROM unknown_terms) t
JOIN (SELECT *, {_MASKED_VARIANTS_SQL} FROM symbols) g USING (species, masked)
"""

AMBIGUOUS_GENE_NAMES = f"""
SELECT species, {s.normalize_text("text")} AS gene_name, count(DISTINCT gene_id) AS genes,
       count(DISTINCT gene_id) FILTER (is_symbol) AS symbol_genes, min(gene_id) AS first_gene_id
FROM (
    SELECT species, gene_id, symbol AS text, true AS is_symbol FROM {s.GENES}
    UNION ALL SELECT species, gene_id, synonym, false FROM {s.GENE_SYNONYMS}
)
WHERE gene_name IS NOT NULL GROUP BY ALL HAVING genes > 1
"""


def _log_choose(n: str, k: str) -> str:
    return f"(lgamma({n} + 1) - lgamma({k} + 1) - lgamma({n} - ({k}) + 1))"


BIN_ENRICHMENT = f"""
WITH bins AS {s.HUMAN_GENE_BINS}, listed AS (
    SELECT DISTINCT list_id, human_gene_id, bin_code
    FROM gene_list_entry JOIN bins ON term = hgnc_acc_id WHERE species = 'human'
), sizes AS (
    SELECT list_id, bin_code, hits, list_genes, bin_genes,
           (SELECT count(DISTINCT human_gene_id) FROM bins) AS universe_genes
    FROM (SELECT list_id, bin_code, count(*) AS hits FROM listed GROUP BY ALL)
    JOIN (SELECT list_id, count(DISTINCT human_gene_id) AS list_genes FROM listed GROUP BY ALL)
        USING (list_id)
    JOIN (SELECT bin_code, count(*) AS bin_genes FROM bins GROUP BY ALL) USING (bin_code)
)
SELECT list_id, bin_code, hits, list_genes, bin_genes, universe_genes,
       (hits / list_genes) / (bin_genes / universe_genes) AS fold,
       greatest(1e-100, sum(exp(
           {_log_choose("bin_genes", "drawn")}
           + {_log_choose("universe_genes - bin_genes", "list_genes - drawn")}
           - {_log_choose("universe_genes", "list_genes")}
       ))) AS p_value
FROM (SELECT *, unnest(range(hits, least(list_genes, bin_genes) + 1)) AS drawn FROM sizes)
GROUP BY list_id, bin_code, hits, list_genes, bin_genes, universe_genes
"""
