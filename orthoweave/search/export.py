"""Export the wide records as files for search service ingestion or user download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orthoweave.plans.release import Release, load_wide_records
from orthoweave.runtime.workspace import child_path, resolve_output_folder
from orthoweave.sinks.csv_files import publish_csv
from orthoweave.sources import Origin

EXPORT_FOLDER = "gene_records_csv"


def gene_records_csv_export(
    spark: SparkSession, origin: Origin | Release, output_root: str | None = None
) -> DataFrame:
    """Write the wide records as CSV, for a search service that has no Spark connector.

    Overwrites the ``gene_records_csv`` folder and returns the records read back from it. The round
    trip is lossless, even for strings containing commas, quotes or line breaks.
    """
    root = resolve_output_folder(spark, output_root, "export")
    return publish_csv(
        load_wide_records(spark, origin), child_path(root, EXPORT_FOLDER)
    )
