"""Cluster exact-duplicate groups into near-duplicate groups using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from orthoweave.operators.graph import connected_components
from orthoweave.operators.joins import many_side, one_side, skew_join


def with_component_id(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    ``nodes`` has one row per ``key``, and ``edges`` has endpoint columns ``a`` and ``b``.
    """
    labels = connected_components(edges, "a", "b").withColumnRenamed("node", key)
    connected_nodes = labels.join(nodes.select(key, "first_id"), key)
    min_ids = connected_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    mapping = skew_join(
        many_side(labels, "component", [key]), one_side(min_ids, "component"), "inner"
    )
    labelled = nodes.join(mapping.select(key, "component_id"), key, "left")
    return labelled.withColumn("component_id", coalesce("component_id", "first_id"))
