"""DuckDB reference queries for the analysis reports."""

from orthoweave.sources import sql as s

ORTHOLOG_CARDINALITY = """
SELECT *, count(*) OVER (PARTITION BY mouse_gene_id) AS human_partners,
       count(*) OVER (PARTITION BY human_gene_id) AS mouse_partners,
       CASE WHEN human_partners = 1 AND mouse_partners = 1 THEN 'one_to_one'
            WHEN mouse_partners = 1 THEN 'one_to_many'
            WHEN human_partners = 1 THEN 'many_to_one'
            ELSE 'many_to_many' END AS pair_type
FROM (
    SELECT mouse_gene_id, human_gene_id, count(*) AS calls FROM ortholog
    WHERE mouse_gene_id IS NOT NULL AND human_gene_id IS NOT NULL GROUP BY ALL
)
"""

RECIPROCAL_BEST_ORTHOLOGS = """
SELECT *, greatest(max(support_count) OVER same_mouse, max(support_count) OVER same_human)
           AS rival_support
FROM (
    SELECT mouse_gene_id, human_gene_id, max(support_count) AS support_count FROM ortholog
    WHERE mouse_gene_id IS NOT NULL AND human_gene_id IS NOT NULL AND support_count IS NOT NULL
    GROUP BY ALL
)
WINDOW same_mouse AS (PARTITION BY mouse_gene_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW),
       same_human AS (PARTITION BY human_gene_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY rival_support IS NULL OR support_count > rival_support
"""

SUPPORT_METHOD_AGREEMENT = f"""
WITH methods AS (SELECT *, count(*) OVER (PARTITION BY method) AS calls FROM {s.CALL_METHODS})
SELECT a.method AS method_a, b.method AS method_b, a.calls AS calls_a, b.calls AS calls_b,
       count(*) AS calls_both, count(*) / (a.calls + b.calls - count(*)) AS jaccard
FROM methods a JOIN methods b ON a.id = b.id AND a.method < b.method
GROUP BY a.method, b.method, a.calls, b.calls
"""

GENE_VIABILITY_CONSENSUS = f"""
SELECT *, CASE WHEN lethal + subviable + viable = 0 THEN 'unknown'
               WHEN lethal > subviable AND lethal > viable THEN 'lethal'
               WHEN subviable > lethal AND subviable > viable THEN 'subviable'
               WHEN viable > lethal AND viable > subviable THEN 'viable'
               ELSE 'tied' END AS verdict
FROM (
    SELECT mouse_gene_id, symbol, stage, count(*) FILTER (result = 'lethal') AS lethal,
           count(*) FILTER (result = 'subviable') AS subviable,
           count(*) FILTER (result = 'viable') AS viable,
           count(*) FILTER (result IS NULL OR result NOT IN ('lethal', 'subviable', 'viable'))
               AS other,
           count(DISTINCT allele_accession_id) AS alleles
    FROM (SELECT *, {s.normalize_text("category")} AS result FROM viability)
    JOIN mouse_gene m ON m.id = mouse_gene_id GROUP BY ALL
)
"""

SCORES_BY_BIN = f"""
WITH measured AS (
    SELECT human_gene_id, 'oe_lof_upper' AS score, oe_lof_upper AS value FROM gnomad_plof
    UNION ALL SELECT human_gene_id, 'pli', pli FROM gnomad_plof
    UNION ALL SELECT age_human_gene_id, 'mean_gene_effect', age_mean_gene_effect FROM {s.AGE}
), per_gene AS (
    SELECT human_gene_id, score, avg(value) AS value
    FROM measured WHERE isfinite(value) GROUP BY ALL
)
SELECT bin_code, score, count(*) AS genes, avg(value) AS mean_value, median(value) AS median_value
FROM {s.HUMAN_GENE_BINS} JOIN per_gene USING (human_gene_id) GROUP BY ALL
"""

CANDIDATE_GENE_RANKING = f"""
SELECT id AS human_gene_id, hgnc_acc_id, symbol, oe_lof_upper, lethal_mouse_genes,
       rank() OVER (ORDER BY oe_lof_upper) AS candidate_rank
FROM human_gene
JOIN (
    SELECT human_gene_id AS id, min(oe_lof_upper) AS oe_lof_upper FROM gnomad_plof
    WHERE isfinite(oe_lof_upper) GROUP BY human_gene_id
) USING (id)
JOIN (
    SELECT human_gene_id AS id, count(DISTINCT mouse_gene_id) AS lethal_mouse_genes FROM ortholog
    WHERE mouse_gene_id IN {s.LETHAL_MOUSE_GENES} GROUP BY human_gene_id
) USING (id)
ANTI JOIN {s.CLIN} ON clin_human_gene_id = id
"""

DRUG_TARGET_LETHALITY_ROLLUP = f"""
WITH knockouts AS (
    SELECT DISTINCT o.human_gene_id AS tested, cav_category
    FROM ortholog o JOIN mouse_gene m ON m.id = o.mouse_gene_id
    JOIN {s.CAV} ON cav_mouse_gene_id = m.id
)
SELECT ['family_tdl', 'family', 'tdl', 'all'][grouping(idg_family, idg_tdl) + 1] AS grouped_by,
       idg_family AS family, idg_tdl AS tdl, count(DISTINCT h.id) AS genes,
       count(DISTINCT tested) AS tested_genes,
       count(DISTINCT tested) FILTER (cav_category = 'lethal') AS lethal_genes,
       lethal_genes / nullif(tested_genes, 0) AS lethal_share
FROM {s.IDG} JOIN human_gene h ON h.id = idg_human_gene_id LEFT JOIN knockouts ON tested = h.id
GROUP BY CUBE (idg_family, idg_tdl) HAVING genes > 0
"""

OVERLAPPING_GENES = """
WITH spans AS (SELECT * FROM mouse_gene WHERE mgi_start <= mgi_stop)
SELECT a.id AS gene_id_a, b.id AS gene_id_b, a.mgi_chromosome,
       least(a.mgi_stop, b.mgi_stop) - greatest(a.mgi_start, b.mgi_start) + 1 AS overlap_bases,
       (a.mgi_start <= b.mgi_start AND b.mgi_stop <= a.mgi_stop)
           OR (b.mgi_start <= a.mgi_start AND a.mgi_stop <= b.mgi_stop) AS nested
FROM spans a JOIN spans b ON a.mgi_chromosome = b.mgi_chromosome AND a.id < b.id
    AND a.mgi_start <= b.mgi_stop AND b.mgi_start <= a.mgi_stop
"""

SYNTENY_RUNS = f"""
WITH located AS (
    SELECT hgnc_human_gene_id AS human_gene_id,
           regexp_extract(hgnc_location_sortable, '^([0-9]+|[XY])[pq]', 1) AS chromosome
    FROM {s.HGNC} WHERE chromosome <> ''
), kept AS (
    SELECT m.id, mgi_chromosome, mgi_start, min(chromosome) AS human_chromosome
    FROM mouse_gene m JOIN ortholog o ON o.mouse_gene_id = m.id JOIN located USING (human_gene_id)
    WHERE mgi_chromosome IS NOT NULL AND mgi_start IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT chromosome) = 1
), marked AS (
    SELECT *, human_chromosome IS DISTINCT FROM lag(human_chromosome)
        OVER (PARTITION BY mgi_chromosome ORDER BY mgi_start, id) AS opens_run
    FROM kept
), numbered AS (
    SELECT *, count(*) FILTER (opens_run)
        OVER (PARTITION BY mgi_chromosome ORDER BY mgi_start, id) AS run_no
    FROM marked
)
SELECT mgi_chromosome, run_no, human_chromosome, min(mgi_start) AS first_start,
       max(mgi_start) AS last_start, count(*) AS genes
FROM numbered GROUP BY ALL
"""
