"""DuckDB reference queries for the change feed jobs."""

from orthoweave.plans.sql import RELEASE_SUMMARY

_FIELDS = (
    "mouse_gene_id",
    "human_gene_id",
    "category",
    "is_max_human_to_mouse",
    "is_max_mouse_to_human",
    "support",
    "support_count",
)

MERGED_ORTHOLOGS = f"""
WITH winners AS (
    SELECT * FROM ortholog_change WHERE op IN ('upsert', 'delete')
    QUALIFY row_number()
        OVER (PARTITION BY ortholog_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT ortholog_id AS id, {", ".join(_FIELDS)}, change_id AS last_change_id
FROM winners WHERE op = 'upsert'
UNION ALL
SELECT *, NULL FROM ortholog ANTI JOIN winners ON id = ortholog_id
"""

NEXT_RELEASE_SUMMARY = f"""
WITH merged AS ({MERGED_ORTHOLOGS})
FROM (WITH ortholog AS (SELECT * EXCLUDE (last_change_id) FROM merged) FROM ({RELEASE_SUMMARY}))
"""

_CHANGED_FIELDS_SQL = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in sorted(_FIELDS)
)

MAPPING_RELEASE_DIFF = f"""
SELECT coalesce(a.id, b.id) AS ortholog_id,
       CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       if(a.id = b.id, [field FOR field IN [{_CHANGED_FIELDS_SQL}] IF field IS NOT NULL], [])
           AS changed_columns,
       am.mgi_gene_acc_id AS old_mouse_accession, bm.mgi_gene_acc_id AS new_mouse_accession,
       ah.hgnc_acc_id AS old_human_accession, bh.hgnc_acc_id AS new_human_accession
FROM ortholog a FULL JOIN ({MERGED_ORTHOLOGS}) b ON a.id = b.id
LEFT JOIN mouse_gene am ON am.id = a.mouse_gene_id
LEFT JOIN mouse_gene bm ON bm.id = b.mouse_gene_id
LEFT JOIN human_gene ah ON ah.id = a.human_gene_id
LEFT JOIN human_gene bh ON bh.id = b.human_gene_id
WHERE change_type <> 'changed' OR changed_columns <> []
"""

ORTHOLOG_HISTORY = f"""
WITH versions AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at)
    FROM ortholog_change WHERE op IN ('upsert', 'delete')
    UNION ALL BY NAME
    SELECT 'upsert' AS op, id AS ortholog_id, * EXCLUDE (id) FROM ortholog
)
SELECT ortholog_id, change_id, changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to, {", ".join(_FIELDS)}
FROM versions
WINDOW in_time AS (PARTITION BY ortholog_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY op = 'upsert' AND coalesce(valid_from < valid_to, true)
"""

OUTDATED_LIST_ANSWERS = f"""
WITH versions AS (
    SELECT m.mgi_gene_acc_id AS mouse, h.hgnc_acc_id AS human, valid_from, valid_to
    FROM ({ORTHOLOG_HISTORY})
    JOIN mouse_gene m ON m.id = mouse_gene_id JOIN human_gene h ON h.id = human_gene_id
),
directed AS (
    SELECT 'mouse' AS species, mouse AS term, human AS target_accession, valid_from, valid_to
    FROM versions
    UNION ALL
    SELECT 'human', human, mouse, valid_from, valid_to FROM versions
)
SELECT entry_id, list_id, species, term, target_accession,
       if(bool_or(valid_to IS NULL), 'gained', 'lost') AS change_type
FROM gene_list_entry JOIN directed USING (species, term)
WHERE target_accession IS NOT NULL
GROUP BY ALL
HAVING bool_or(valid_to IS NULL) <> bool_or(
    coalesce(epoch_us(valid_from) <= epoch_us(submitted_at), true)
    AND coalesce(epoch_us(submitted_at) < epoch_us(valid_to), true)
)
"""
