"""DuckDB reference queries for the graph jobs, using label propagation until convergence."""

from orthoweave.sources import sql as s

_EDGES_SQL = """(
    WITH calls AS (
        SELECT DISTINCT mouse_gene_id AS m, human_gene_id AS h FROM ortholog
        WHERE m IN (SELECT id FROM mouse_gene) AND h IN (SELECT id FROM human_gene)
    )
    SELECT 'mouse' AS species, m AS gene_id, 'human' AS to_species, h AS to_id FROM calls
    UNION ALL SELECT 'human', h, 'mouse', m FROM calls
)"""

ORTHOLOG_GROUPS = f"""
WITH RECURSIVE links AS {_EDGES_SQL}, labels(species, gene_id, label) USING KEY (species, gene_id) AS (
    SELECT 'mouse', id, id FROM mouse_gene
    UNION ALL
    SELECT to_species, to_id, min(labels.label)
    FROM labels JOIN links USING (species, gene_id)
    LEFT JOIN recurring.labels known ON known.species = to_species AND known.gene_id = to_id
    WHERE known.label IS NULL OR labels.label < known.label
    GROUP BY to_species, to_id
), members AS (
    SELECT species, gene_id, if(label IS NULL, 'human', 'mouse') AS group_species,
           coalesce(label, gene_id) AS group_gene_id
    FROM {s.GENES} LEFT JOIN labels USING (species, gene_id)
)
SELECT *, count(*) FILTER (species = 'mouse') OVER family AS mouse_genes,
       count(*) FILTER (species = 'human') OVER family AS human_genes
FROM members WINDOW family AS (PARTITION BY group_species, group_gene_id)
"""

LETHAL_EVIDENCE_DISTANCE = f"""
WITH RECURSIVE links AS {_EDGES_SQL},
reached(species, gene_id, distance, lethal_gene_id) USING KEY (species, gene_id) AS (
    SELECT 'mouse', id, 0, id FROM {s.LETHAL_MOUSE_GENES}
    UNION ALL
    SELECT to_species, to_id, min(reached.distance) + 1, min(reached.lethal_gene_id)
    FROM reached JOIN links USING (species, gene_id)
    LEFT JOIN recurring.reached known ON known.species = to_species AND known.gene_id = to_id
    WHERE known.distance IS NULL
    GROUP BY to_species, to_id
)
SELECT species, gene_id, distance, lethal_gene_id
FROM {s.GENES} LEFT JOIN reached USING (species, gene_id)
"""

SYNONYM_CLUSTERS = f"""
WITH RECURSIVE names AS (
    SELECT DISTINCT species, gene_id, {s.normalize_text("synonym")} AS name FROM {s.GENE_SYNONYMS}
), labels(species, gene_id, cluster_id) USING KEY (species, gene_id) AS (
    SELECT species, gene_id, gene_id FROM {s.GENES}
    UNION ALL
    SELECT species, gene_id, min(offered)
    FROM (
        SELECT species, name, min(cluster_id) AS offered
        FROM labels JOIN names USING (species, gene_id) GROUP BY species, name
    )
    JOIN names USING (species, name)
    JOIN recurring.labels known USING (species, gene_id)
    WHERE offered < known.cluster_id
    GROUP BY species, gene_id
)
SELECT *, count(*) OVER (PARTITION BY species, cluster_id) AS cluster_genes FROM labels
"""
