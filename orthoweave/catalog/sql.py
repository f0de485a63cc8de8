"""DuckDB reference queries for the catalog jobs, assuming the bundled catalog."""

from orthoweave.plans.sql import GENE_RECORDS, human_evidence_joins_sql
from orthoweave.sources import sql as s

HUMAN_DISPLAY_COLUMNS = """
    hg_ensembl_gene_acc_id, hg_hgnc_acc_id, hg_name, hg_symbol, hgnc_location_sortable,
    hgnc_locus_group, hgs_synonyms, age_mean_gene_effect, gnp_oe_lof, gnp_oe_lof_lower,
    gnp_oe_lof_upper, gnp_oe_mis, gnp_oe_mis_lower, gnp_oe_mis_upper, gnp_oe_syn, gnp_oe_syn_lower,
    gnp_oe_syn_upper, gnp_pli, clin_haploinsufficiency, clin_triplosensitivity, idg_family, idg_tdl
"""

MOUSE_DISPLAY_COLUMNS = """
    mg_ensembl_gene_acc_id, mg_mgi_chromosome, mg_mgi_gene_acc_id, mg_mgi_start, mg_mgi_stop,
    mg_name, mg_subtype, mg_symbol, mg_type, mgs_synonyms, cav_allele_symbol, cav_category
"""

DISPLAY_COLUMNS = f"""
    {HUMAN_DISPLAY_COLUMNS}, {MOUSE_DISPLAY_COLUMNS}, o_category, o_is_max_human_to_mouse,
    o_is_max_mouse_to_human, o_support, o_support_count, f_bin, f_bin_code
"""

GENE_RECORDS_DISPLAY = f"SELECT {DISPLAY_COLUMNS} FROM ({GENE_RECORDS})"

MOUSE_TESTS = f"""
SELECT mg.*, adult.id AS comb_adu_via_id, adult.mouse_gene_id AS comb_adu_via_mouse_gene_id,
       adult.allele_accession_id AS comb_adu_via_allele_accession_id,
       adult.allele_symbol AS comb_adu_via_allele_symbol, adult.category AS comb_adu_via_category,
       embryo.mouse_gene_id AS emb_via_mouse_gene_id,
       embryo.allele_accession_id AS emb_via_allele_accession_id,
       embryo.category AS emb_via_category, link.gene_id AS mouse_gen_syn_rel_mouse_gene_id,
       link.synonym_id AS mouse_gen_syn_rel_mouse_gene_synonym_id
FROM {s.MG}
LEFT JOIN (FROM viability WHERE stage = 'adult') adult ON adult.mouse_gene_id = mg_id
LEFT JOIN (FROM viability WHERE stage = 'embryo') embryo ON embryo.mouse_gene_id = mg_id
LEFT JOIN (FROM gene_synonym_relation WHERE species = 'mouse') link ON link.gene_id = mg_id
"""

ORTHOLOG_EVIDENCE = f"""
SELECT * FROM {s.O}
LEFT JOIN {s.HG} ON o_human_gene_id = hg_id
{human_evidence_joins_sql("age", "clin", "gnp", "hgnc")}
LEFT JOIN {s.HGS} ON hgs_hgnc_acc_id = hg_hgnc_acc_id
{human_evidence_joins_sql("idg")}
"""

GENE_FACT_SHEETS = f"""
WITH records AS ({GENE_RECORDS}),
shown AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_position
    FROM (SELECT regexp_extract_all('{DISPLAY_COLUMNS}', '\\w+') AS names)
),
cells AS (
    FROM (SELECT mg_id, o_id, hg_id, COLUMNS('^(age_mean|gnp_oe|gnp_pli)') FROM records)
    UNPIVOT (score FOR column_name IN (COLUMNS(* EXCLUDE (mg_id, o_id, hg_id))))
    UNION ALL BY NAME
    SELECT * EXCLUDE (texts), unnest(texts) AS text_value
    FROM (SELECT mg_id, o_id, hg_id, hgs_synonyms, mgs_synonyms, cav_category FROM records)
    UNPIVOT (texts FOR column_name IN (hgs_synonyms, mgs_synonyms, cav_category))
    UNION ALL BY NAME
    FROM (
        SELECT mg_id, o_id, hg_id, COLUMNS(
            lambda name: name !~ '(age_|gnp_|.gs_|cav_category).*|(mg|o|hg)_id'
        )::VARCHAR FROM records
    ) UNPIVOT (text_value FOR column_name IN (COLUMNS(* EXCLUDE (mg_id, o_id, hg_id))))
)
SELECT DISTINCT
    CASE WHEN prefix IN ('mg', 'mgs', 'cav') THEN 'mouse_gene'
         WHEN prefix IN ('o', 'f') THEN 'ortholog' ELSE 'human_gene' END AS entity,
    CASE entity WHEN 'mouse_gene' THEN mg_id WHEN 'ortholog' THEN o_id ELSE hg_id END AS entity_id,
    CASE prefix WHEN 'age' THEN 'Human cell essentiality scores (Achilles gene effect)'
                WHEN 'gnp' THEN 'Constraint scores (gnomAD)'
                WHEN 'clin' THEN 'Haploinsufficiency classification (ClinGen)'
                WHEN 'idg' THEN 'Illuminating Druggable Genome categories (IDG)'
                WHEN 'cav' THEN 'primary / adult viability'
                WHEN 'f' THEN 'FUSIL bin categories' ELSE '' END AS heading,
    column_position, column_name, text_value, score
FROM (SELECT *, split_part(column_name, '_', 1) AS prefix FROM cells JOIN shown USING (column_name))
WHERE entity_id IS NOT NULL
"""
