"""Read Parquet extracts of the gene database and the feeds delivered to the same folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orthoweave.runtime.workspace import child_path, escape_glob_path
from orthoweave.sources.registry import CONSTRAINT_SCORES, SourceSpec
from orthoweave.sources.store import Store

_ORTHOLOG_FIELDS = (
    "mouse_gene_id bigint, human_gene_id bigint, category string, is_max_human_to_mouse string, "
    "is_max_mouse_to_human string, support string, support_count int"
)

TABLE_SCHEMAS = {
    "mouse_gene": (
        "id bigint, mgi_gene_acc_id string, symbol string, name string, "
        "ensembl_gene_acc_id string, mgi_chromosome string, mgi_start bigint, mgi_stop bigint, "
        "type string, subtype string"
    ),
    "human_gene": (
        "id bigint, hgnc_acc_id string, symbol string, name string, ensembl_gene_acc_id string"
    ),
    "ortholog": f"id bigint, {_ORTHOLOG_FIELDS}",
    "fusil": "id bigint, ortholog_id bigint, mouse_gene_id bigint, bin string, bin_code string",
    "viability": (
        "id bigint, stage string, mouse_gene_id bigint, allele_accession_id string, "
        "allele_symbol string, category string"
    ),
    "gene_synonym": "id bigint, species string, synonym string, gene_acc_id string",
    "gene_synonym_relation": "gene_id bigint, species string, synonym_id bigint",
    "mapping_filter": "id bigint, species string, gene_id bigint",
    "gnomad_plof": (
        "id bigint, human_gene_id bigint, "
        + ", ".join(f"{score} double" for score in CONSTRAINT_SCORES)
    ),
    "human_annotation": (
        "id bigint, provider string, human_gene_id bigint, mean_gene_effect double, "
        "haploinsufficiency string, triplosensitivity string, location_sortable string, "
        "locus_group string, family string, tdl string"
    ),
    "gene_list_entry": (
        "entry_id bigint, list_id bigint, species string, term string, submitted_at timestamp"
    ),
    "ortholog_change": (
        f"change_id bigint, op string, changed_at timestamp, ortholog_id bigint, {_ORTHOLOG_FIELDS}"
    ),
}

FILES_PER_BATCH = 1000

# By default, a file stream silently skips files over a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class ExtractFolder(Store):
    """A folder that stores each table as ``<table>.parquet``, either a single file or a folder."""

    path: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a full table using its declared schema."""
        table_path = child_path(self.path, f"{name}.parquet")
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            escape_glob_path(table_path)
        )

    def stream(
        self, spark: SparkSession, name: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        # File streams treat a plain path as a folder. A glob also matches a single file, but
        # silently ignores a missing table, so open the table first to fail fast.
        schema = self.table(spark, name).schema
        pattern = child_path(escape_glob_path(self.path), f"{{{name}.parquet}}")
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        return reader.schema(schema).parquet(pattern)

    def read(self, spark: SparkSession, source: SourceSpec) -> DataFrame:
        df = self.table(spark, source.extract)
        if source.selector:
            column, value = source.selector
            df = df.filter(col(column) == value)
        if source.columns:
            df = df.selectExpr(
                *(f"{old} AS {new}" for new, old in source.columns.items())
            )
        return df

    def viability_tests(self, spark: SparkSession) -> DataFrame:
        return self.table(spark, "viability")

    def shared_column(
        self, spark: SparkSession, sources: Sequence[SourceSpec], column: str
    ) -> DataFrame:
        first = sources[0]
        if not first.selector:
            return super().shared_column(spark, sources, column)
        names_by_selector = {source.selector[1]: source.name for source in sources}
        df = self.table(spark, first.extract).select(
            first.selector[0], first.columns[column]
        )
        df = df.toDF("source", column).filter(
            col("source").isin(list(names_by_selector))
        )
        return df.replace(names_by_selector, subset="source")

    def __str__(self) -> str:
        return f"extracts in {self.path}"
