"""Load the published records into a search collection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, sha1, struct, to_json
from pyspark.sql.types import DoubleType

from orthoweave.functions.numbers import finite
from orthoweave.functions.text import keywords
from orthoweave.operators.columns import require_columns
from orthoweave.plans.release import Release, get_key_columns, load_wide_records
from orthoweave.runtime.workspace import child_path, resolve_output_folder
from orthoweave.sources import Origin

COLLECTION_FOLDER = "search_collection"

SEARCHABLE_FIELDS = (
    "mg_mgi_gene_acc_id",
    "mg_ensembl_gene_acc_id",
    "mg_symbol",
    "mg_name",
    "mgs_synonyms",
    "hg_hgnc_acc_id",
    "hg_ensembl_gene_acc_id",
    "hg_symbol",
    "hg_name",
    "hgs_synonyms",
)


@dataclass(frozen=True)
class SearchCollection:
    """A document collection accessed through a Spark data source.

    To use a search service, add its connector to the classpath and pass the connector's format name
    and options. Use :meth:`in_folder` for a file-backed collection.
    """

    source_format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def in_folder(cls, path: str, file_format: str = "parquet") -> SearchCollection:
        return cls(file_format, {"path": path})

    def replace(self, documents: DataFrame) -> None:
        """Overwrite the collection with ``documents``. Each task writes its own partition."""
        documents.write.format(self.source_format).options(**self.options).mode(
            "overwrite"
        ).save()

    def documents(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.source_format).options(**self.options).load()


def build_search_documents(
    records: DataFrame,
    key_columns: Sequence[str] = (),
    searchable_fields: Sequence[str] = SEARCHABLE_FIELDS,
) -> DataFrame:
    """Convert each record to a document with a unique ``id``, its fields and its ``keywords``.

    The id is a hash of ``key_columns``. It is stable across releases and task retries, so resending
    a document is idempotent. NaN and infinite values become null because search services reject
    them. The defaults work for both published datasets. A missing key column raises an error,
    since documents would otherwise overwrite each other.
    """
    key_columns = key_columns or get_key_columns(records)
    require_columns(records, key_columns, "The dataset")
    searchable_fields = [name for name in searchable_fields if name in records.columns]
    fields = [
        (
            finite(column.name).alias(column.name)
            if column.dataType == DoubleType()
            else column.name
        )
        for column in records.schema
    ]
    return records.select(
        sha1(to_json(struct(*key_columns))).alias("id"),
        *fields,
        keywords(concat_ws(" ", *searchable_fields)).alias("keywords"),
    )


def search_index_load(
    spark: SparkSession,
    origin: Origin | Release,
    output_root: str | None = None,
    collection: SearchCollection | None = None,
) -> DataFrame:
    """Overwrite a collection with a release's wide records and return the loaded documents.

    If ``origin`` is not a :class:`Release`, the records are built from its sources.
    ``collection`` defaults to the ``search_collection`` folder under the output root.
    """
    root = resolve_output_folder(spark, output_root, "search")
    collection = collection or SearchCollection.in_folder(
        child_path(root, COLLECTION_FOLDER)
    )
    collection.replace(build_search_documents(load_wide_records(spark, origin)))
    return collection.documents(spark)
