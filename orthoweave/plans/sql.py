"""DuckDB reference queries for the expected output of the dataset jobs."""

from orthoweave.sources import sql as s


def _synonyms(species: str) -> str:
    return f"""(
        SELECT gene_id, {s.collect_text_set("synonym")} AS texts
        FROM {s.GENE_SYNONYMS} WHERE species = '{species}' GROUP BY gene_id
    ) AS named"""


def human_evidence_joins_sql(*prefixes: str) -> str:
    """Build a LEFT JOIN clause on the human gene id for each evidence source."""
    return "\n".join(
        f"LEFT JOIN {s.TABLES_BY_PREFIX[prefix]} ON {prefix}_human_gene_id = hg_id"
        for prefix in prefixes
    )


def _mapping_sql(mouse_filter_key: str, human_filter_key: str, calls: str = s.O) -> str:
    return f"""
    SELECT o.*, mg_mgi_gene_acc_id, mg_symbol, mmf.*, hg_hgnc_acc_id, hg_symbol, hmf.*
    FROM {calls}
    LEFT JOIN {s.MG} ON o_mouse_gene_id = mg_id
    LEFT JOIN {s.MMF} ON o_mouse_gene_id = {mouse_filter_key}
    LEFT JOIN {s.HG} ON o_human_gene_id = hg_id
    LEFT JOIN {s.HMF} ON o_human_gene_id = {human_filter_key}
    """


def published_mapping_sql(calls: str) -> str:
    """Build the published mapping query over ``calls``, a relation ``o`` with prefixed columns."""
    return _mapping_sql("mmf_id", "hmf_id", calls)


ORTHOLOG_CALLS = f"SELECT * FROM {s.O}"

HUMAN_GENES_WITH_SYNONYMS = f"""(
    SELECT hg.*, coalesce(texts, []) AS hgs_synonyms
    FROM {s.HG} LEFT JOIN {_synonyms("human")} ON gene_id = hg_id
) AS hg"""

MOUSE_GENE_WIDE = f"""
WITH alleles AS (
    SELECT DISTINCT cav_mouse_gene_id, cav_allele_accession_id, cav_allele_symbol FROM {s.CAV}
), results AS (
    SELECT cav_mouse_gene_id AS gene, cav_allele_accession_id AS accession,
           {s.collect_text_set("cav_category")} AS categories
    FROM {s.CAV} GROUP BY ALL
)
SELECT mg.*, coalesce(texts, []) AS mgs_synonyms, cav_allele_accession_id, cav_allele_symbol,
       coalesce(categories, []) AS cav_category
FROM {s.MG}
LEFT JOIN {_synonyms("mouse")} ON gene_id = mg_id
LEFT JOIN alleles ON cav_mouse_gene_id = mg_id
LEFT JOIN results ON gene = mg_id AND accession = cav_allele_accession_id
"""

HUMAN_GENE_WIDE = f"""
SELECT age.*, clin.*, gnp.*, hgnc.*, hg.*, idg.*, pharos.*
FROM {HUMAN_GENES_WITH_SYNONYMS}
{human_evidence_joins_sql("age", "clin", "gnp", "hgnc", "idg", "pharos")}
"""

ORTHOLOG_MOUSE_WIDE = (
    f"SELECT * FROM {s.O} LEFT JOIN ({MOUSE_GENE_WIDE}) ON o_mouse_gene_id = mg_id"
)

ORTHOLOG_HUMAN_WIDE = (
    f"SELECT * FROM {s.O} LEFT JOIN ({HUMAN_GENE_WIDE}) ON o_human_gene_id = hg_id"
)

GENE_RECORDS = f"""
WITH mouse AS ({MOUSE_GENE_WIDE}), human AS ({HUMAN_GENE_WIDE})
SELECT * FROM {s.O}
LEFT JOIN {s.F} ON o_id = f_ortholog_id
LEFT JOIN mouse ON o_mouse_gene_id = mg_id
LEFT JOIN human ON o_human_gene_id = hg_id
UNION ALL BY NAME SELECT * FROM {s.F} ANTI JOIN ortholog ON id = f_ortholog_id
UNION ALL BY NAME SELECT * FROM mouse ANTI JOIN ortholog ON mouse_gene_id = mg_id
UNION ALL BY NAME SELECT * FROM human ANTI JOIN ortholog ON human_gene_id = hg_id
"""

MOUSE_MAPPING = f"SELECT * FROM {s.MG} LEFT JOIN {s.MMF} ON mg_id = mmf_mouse_gene_id"

HUMAN_MAPPING = f"SELECT * FROM {s.HG} LEFT JOIN {s.HMF} ON hg_id = hmf_human_gene_id"

ORTHOLOG_MOUSE_MAPPING = (
    f"SELECT * FROM {s.O} LEFT JOIN ({MOUSE_MAPPING}) ON o_mouse_gene_id = mg_id"
)

ORTHOLOG_HUMAN_MAPPING = (
    f"SELECT * FROM {s.O} LEFT JOIN ({HUMAN_MAPPING}) ON o_human_gene_id = hg_id"
)

ORTHOLOG_MAPPING_FLAT = (
    f"{ORTHOLOG_HUMAN_MAPPING} LEFT JOIN ({MOUSE_MAPPING}) ON o_mouse_gene_id = mg_id"
)

ORTHOLOG_MAPPING = published_mapping_sql(s.O)

ORTHOLOG_MAPPING_BY_OWNER = _mapping_sql("mmf_mouse_gene_id", "hmf_human_gene_id")

MOUSE_GENE_FLAT = f"""
SELECT * EXCLUDE (mgsr_mouse_gene_id, mgsr_mouse_gene_synonym_id)
FROM {s.MG}
LEFT JOIN {s.F} ON mg_id = f_mouse_gene_id
LEFT JOIN ({s.MGSR} LEFT JOIN {s.MGS} ON mgsr_mouse_gene_synonym_id = mgs_id)
    ON mg_id = mgsr_mouse_gene_id
LEFT JOIN {s.CAV} ON mg_id = cav_mouse_gene_id
LEFT JOIN {s.IEV} ON mg_id = iev_mouse_gene_id
"""

HUMAN_GENE_FLAT = f"""
SELECT age.*, clin.*, gnp.*, hgnc.*, hg.*, hgs.*, idg.*
FROM {s.HG}
{human_evidence_joins_sql("age", "clin", "gnp", "hgnc")}
LEFT JOIN ({s.HGSR} LEFT JOIN {s.HGS} ON hgsr_human_gene_synonym_id = hgs_id)
    ON hg_id = hgsr_human_gene_id
LEFT JOIN {s.IDG} ON hg_id = idg_id
"""

_DATASETS = (
    ("gene_records", GENE_RECORDS, 62),
    ("ortholog_mapping", ORTHOLOG_MAPPING, 16),
)

RELEASE_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS dataset, count(*) AS row_count, {column_count} AS column_count,
           count(DISTINCT o_id) AS orthologs,
           count(DISTINCT mg_mgi_gene_acc_id) AS mouse_accessions,
           count(DISTINCT hg_hgnc_acc_id) AS human_accessions
    FROM ({query})
    """ for name, query, column_count in _DATASETS)

TRIAL_RELEASE_SIZES = f"""
SELECT row_limit, dataset, if(row_limit < 0, size, least(size, row_limit)) AS row_count,
       column_count
FROM (
    SELECT unnest([-1, 100, 0]) AS row_limit, dataset, row_count AS size, column_count
    FROM ({RELEASE_SUMMARY})
)
"""

MOUSE_GENE_PREVIEW = """
SELECT row_index, (generate_subscripts(cells, 1) - 1)::INTEGER AS col_index,
       unnest(['id', 'mgi_gene_acc_id', 'symbol', 'name', 'ensembl_gene_acc_id', 'mgi_chromosome',
               'mgi_start', 'mgi_stop', 'type', 'subtype']) AS column_name,
       unnest([coalesce(cell, '<null>') FOR cell IN cells]) AS value
FROM (
    SELECT (row_number() OVER (ORDER BY id) - 1)::INTEGER AS row_index,
           [id::VARCHAR, mgi_gene_acc_id, symbol, name, ensembl_gene_acc_id, mgi_chromosome,
            mgi_start::VARCHAR, mgi_stop::VARCHAR, type, subtype] AS cells
    FROM mouse_gene ORDER BY id LIMIT 10
)
"""
