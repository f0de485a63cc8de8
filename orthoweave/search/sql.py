"""DuckDB SQL queries that define the expected output of the search jobs."""

from orthoweave.plans.sql import GENE_RECORDS
from orthoweave.sources import sql as s

MOUSE_GENE_DOCUMENTS = f"""
WITH named AS (
    SELECT gene_id AS id, {s.collect_text_set("synonym")} AS synonyms
    FROM {s.GENE_SYNONYMS} WHERE species = 'mouse' GROUP BY ALL
), allele AS (
    SELECT mouse_gene_id AS id, allele_accession_id AS accession,
           {s.collect_text_set("allele_symbol")} AS symbols, {s.collect_text_set("category")} AS categories
    FROM viability WHERE stage = 'adult' AND allele_accession_id IS NOT NULL
    GROUP BY mouse_gene_id, allele_accession_id
), tested AS (
    SELECT id, list(struct_pack(accession, symbols, categories) ORDER BY accession) AS alleles
    FROM allele GROUP BY id
), bins AS (
    SELECT ortholog_id, {s.collect_text_set("bin_code")} AS codes FROM fusil GROUP BY ALL
), paired AS (
    SELECT o.mouse_gene_id AS id,
           list(struct_pack(ortholog_id := o.id, hgnc_acc_id := h.hgnc_acc_id, symbol := h.symbol,
                            support_count := o.support_count, bin_codes := coalesce(codes, []))
                ORDER BY o.id) AS orthologs
    FROM ortholog o
    LEFT JOIN human_gene h ON h.id = o.human_gene_id
    LEFT JOIN bins ON bins.ortholog_id = o.id
    GROUP BY o.mouse_gene_id
)
SELECT id AS mouse_gene_id, mgi_gene_acc_id, symbol, coalesce(synonyms, []) AS synonyms,
       coalesce(alleles, []) AS alleles, coalesce(orthologs, []) AS orthologs
FROM mouse_gene LEFT JOIN named USING (id) LEFT JOIN tested USING (id) LEFT JOIN paired USING (id)
"""

_FACET_VALUES = {
    "o_category": "o_category",
    "f_bin_code": "f_bin_code",
    "mg_type": "mg_type",
    "cav_category": "unnest(cav_category)",
    "hgnc_locus_group": "hgnc_locus_group",
    "clin_haploinsufficiency": "clin_haploinsufficiency",
    "idg_family": "idg_family",
    "idg_tdl": "idg_tdl",
}
_FACET_ROWS = " UNION ALL ".join(
    f"SELECT '{facet}' AS facet, {value} AS value, mg_id, hg_id FROM wide"
    for facet, value in _FACET_VALUES.items()
)

FACET_COUNTS = f"""
WITH wide AS ({GENE_RECORDS})
SELECT facet, value, count(*) AS records, count(DISTINCT mg_id) AS mouse_genes,
       count(DISTINCT hg_id) AS human_genes
FROM ({_FACET_ROWS}) WHERE value IS NOT NULL GROUP BY ALL
"""

GENE_NAME_POSTINGS = rf"""
WITH texts AS (
    SELECT species, gene_id, 'symbol' AS field, symbol AS text FROM {s.GENES}
    UNION ALL SELECT species, gene_id, 'name', name FROM {s.GENES}
    UNION ALL SELECT species, gene_id, 'synonym', synonym FROM {s.GENE_SYNONYMS}
), postings AS (
    SELECT species, lower(written) AS word, gene_id, {s.collect_text_set("field")} AS fields
    FROM (SELECT *, unnest(regexp_extract_all(text, '[\pL\pN]+')) AS written FROM texts)
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY species, word) AS word_genes FROM postings
"""
