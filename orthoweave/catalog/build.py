"""Build the datasets declared in a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orthoweave.catalog.model import Catalog, SourceNode
from orthoweave.operators.columns import (
    prefixed,
    select_columns,
    require_columns,
    require_unique_column_names,
)
from orthoweave.operators.joins import JoinSide
from orthoweave.operators.star import StarJoin
from orthoweave.plans.release import Release, load_wide_records
from orthoweave.runtime.threads import run_concurrently
from orthoweave.sources import Origin, Sources


def build_dataset(sources: Sources, root: SourceNode) -> DataFrame:
    """Join a tree of sources, validating its definition before any data is read."""
    for node in root.walk():
        parent_keys = [child.parent_key for child in node.attach if child.parent_key]
        referenced_columns = [node.key, *parent_keys, *node.exclude]
        require_columns(
            sources.plain(node.table), referenced_columns, f"The source {node.table}"
        )
    columns = [
        (prefixed(node.prefix, name), name in node.exclude)
        for node in root.walk()
        for name in sources.plain(node.table).columns
    ]
    require_unique_column_names(name for name, _ in columns)
    return select_columns(
        _build_star_join(sources, root).rows,
        [name for name, excluded in columns if not excluded],
    )


def catalog_mouse_build(
    spark: SparkSession, origin: Origin, catalog_path: str | None = None
) -> DataFrame:
    """Build the ``mouse_tests`` dataset: genes joined to their tests and synonym links."""
    return build_dataset(
        Sources(spark, origin), Catalog.load(catalog_path).dataset("mouse_tests")
    )


def catalog_mapping_build(
    spark: SparkSession, origin: Origin, catalog_path: str | None = None
) -> DataFrame:
    """Build the ``ortholog_evidence`` dataset: orthologs joined to their human gene's evidence.

    Synonyms are joined on public accession, so genes with the same accession share synonyms.
    """
    root = Catalog.load(catalog_path).dataset("ortholog_evidence")
    return build_dataset(Sources(spark, origin), root)


def gene_records_display(
    spark: SparkSession, origin: Origin | Release, catalog_path: str | None = None
) -> DataFrame:
    """Select the catalog's display columns from the wide records, without deduplicating."""
    display_columns = Catalog.load(catalog_path).display_columns
    return select_columns(load_wide_records(spark, origin), display_columns)


def _build_star_join(sources: Sources, node: SourceNode) -> StarJoin:
    if not node.attach:
        return sources.star(node.table, node.prefix)

    def build_join_side(child: SourceNode) -> JoinSide:
        return _build_star_join(sources, child).on(prefixed(child.prefix, child.key))

    # Attach sources with the same join key together so they share a shuffle.
    sides_by_key: dict[str, list[JoinSide]] = {}
    for child, side in zip(
        node.attach, run_concurrently(sources.spark, build_join_side, node.attach)
    ):
        sides_by_key.setdefault(child.parent_key or node.key, []).append(side)

    # Join on the node's own key last so the result is already partitioned for the parent join.
    star = sources.star(node.table, node.prefix).spread()
    for join_key in sorted(sides_by_key, key=lambda join_key: join_key == node.key):
        star = star.attach_all(prefixed(node.prefix, join_key), sides_by_key[join_key])
    return star
