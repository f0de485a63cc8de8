"""Report how the pending changes will affect the ortholog mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from orthoweave.changes.feed import (
    CALL_FIELDS,
    DELETED_COLUMN,
    read_ortholog_changes,
    get_latest_versions,
)
from orthoweave.functions.lists import names_where
from orthoweave.operators.columns import prefix_columns
from orthoweave.operators.joins import many_side, one_side, skew_join
from orthoweave.sources import SPECIES, Origin, Sources
from orthoweave.sources.genes import genes


def mapping_release_diff(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return added, removed and changed calls, with the old and new accessions of both genes.

    No-op changes are omitted. Only calls in the change feed can differ, so the new release
    is never built in full.
    """
    sources = Sources(spark, origin)
    changes = read_ortholog_changes(sources)
    old = prefix_columns(sources.plain("ortholog"), "old")
    in_old = col("old_id").isNotNull()
    in_new = ~col(DELETED_COLUMN)
    new = get_latest_versions(changes).select(
        col("id").alias("ortholog_id"),
        DELETED_COLUMN,
        *(when(in_new, col(name)).alias(f"new_{name}") for name in CALL_FIELDS),
    )
    change_conditions = {
        name: in_old & in_new & ~col(f"old_{name}").eqNullSafe(col(f"new_{name}"))
        for name in sorted(CALL_FIELDS)
    }
    change_type = when(~in_old, "added").when(~in_new, "removed").otherwise("changed")
    diff = (
        new.join(old, col("ortholog_id") == col("old_id"), "left")
        .withColumn("changed_columns", names_where(change_conditions))
        .filter((in_old != in_new) | (size("changed_columns") > 0))
        .withColumn("change_type", change_type)
    )

    accession_cols = []
    for species in SPECIES:
        for release, calls in (("old", old), ("new", prefix_columns(changes, "new"))):
            gene_key = f"{release}_{species.gene_key}"
            accession_col = f"{release}_{species.name}_accession"
            accessions = (
                genes(sources, species)
                .select("gene_id", "accession")
                .toDF(gene_key, accession_col)
            )
            diff_side = many_side(diff, gene_key, ["ortholog_id"], like=calls)
            diff = skew_join(diff_side, one_side(accessions, gene_key))
            accession_cols.append(accession_col)
    return diff.select("ortholog_id", "change_type", "changed_columns", *accession_cols)
