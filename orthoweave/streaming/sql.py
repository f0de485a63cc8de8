"""DuckDB reference queries for the streaming tables after all input has been processed."""

from orthoweave.changes.sql import MERGED_ORTHOLOGS
from orthoweave.plans.sql import published_mapping_sql
from orthoweave.sources import sql as s

CURRENT_MAPPING = published_mapping_sql(
    f"(SELECT COLUMNS(* EXCLUDE (last_change_id)) AS 'o_\\0' FROM ({MERGED_ORTHOLOGS})) AS o"
)

ALLELE_CATEGORIES = f"""
SELECT mouse_gene_id, allele_accession_id, symbol AS gene_symbol,
       {s.collect_text_set("category")} AS categories, count(*) AS tests
FROM viability JOIN mouse_gene m ON m.id = mouse_gene_id
WHERE stage = 'adult' AND allele_accession_id IS NOT NULL GROUP BY ALL
"""

ACCESSION_LOOKUP_RESULTS = f"""
WITH partners AS (
    SELECT 'mouse' AS species, mouse_gene_id AS gene_id, count(DISTINCT human_gene_id) AS n
    FROM ortholog GROUP BY ALL
    UNION ALL
    SELECT 'human', human_gene_id, count(DISTINCT mouse_gene_id) FROM ortholog GROUP BY ALL
), known AS (
    SELECT species, accession AS term, gene_id, symbol, coalesce(n, 0) AS n
    FROM {s.GENES} LEFT JOIN partners USING (species, gene_id)
)
SELECT entry_id, list_id, count(known.gene_id) AS gene_count,
       if(gene_count = 1, min(known.gene_id), NULL) AS gene_id,
       if(gene_count = 1, min(known.symbol), NULL) AS symbol,
       if(gene_count = 1, min(n), NULL) AS partner_genes
FROM {s.GENE_LIST_ENTRIES} LEFT JOIN known USING (species, term) GROUP BY entry_id, list_id
"""

DAILY_LOOKUP_COUNTS = f"""
SELECT lookup_day, species, term, count(DISTINCT entry_id) AS entries,
       count(DISTINCT list_id) AS lists
FROM (
    SELECT make_timestamp(epoch_us(submitted_at))::DATE AS lookup_day, species,
           {s.normalize_text("term")} AS term, entry_id, list_id
    FROM gene_list_entry
)
WHERE term IS NOT NULL GROUP BY ALL
"""
