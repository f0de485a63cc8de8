"""DuckDB SQL queries for the models' training data. Predictions cannot be expressed in SQL."""

LETHALITY_LABELS = """
SELECT m.id AS mouse_gene_id, avg((category = 'lethal')::INTEGER) > 0.5 AS label
FROM mouse_gene m
LEFT JOIN (FROM viability WHERE stage = 'adult' AND category IN ('lethal', 'subviable', 'viable'))
    ON mouse_gene_id = m.id
GROUP BY m.id
"""

BIN_LABELS = """
SELECT o.id AS ortholog_id, arg_max(bin_code, f.id) AS label
FROM ortholog o LEFT JOIN (FROM fusil WHERE bin_code IS NOT NULL) f ON f.ortholog_id = o.id
GROUP BY o.id
"""

OBSERVED_EFFECTS = """
SELECT h.id AS human_gene_id, avg(mean_gene_effect) AS observed_effect
FROM human_gene h
LEFT JOIN (
    FROM human_annotation WHERE provider = 'achilles_gene_effect' AND isfinite(mean_gene_effect)
) ON human_gene_id = h.id
GROUP BY h.id
"""

COMPLETE_PROFILES = """
SELECT id AS gnp_id, oe_lof, oe_mis, oe_syn, pli FROM gnomad_plof
WHERE isfinite(oe_lof) AND isfinite(oe_mis) AND isfinite(oe_syn) AND isfinite(pli)
"""
