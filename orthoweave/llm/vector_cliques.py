"""Count the similarity edges in a dense cluster of vectors without pairwise comparisons.

By the triangle inequality, vectors within half the threshold angle of a centroid form a clique.
Near-duplicates can therefore be processed in linear rather than quadratic time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from orthoweave.operators.groups import with_group_aggregates
from orthoweave.operators.joins import many_side, one_side, skew_join
from orthoweave.runtime.workspace import materialize

# Vectors this close to the boundary fall back to exact comparison, so rounding never adds an edge.
_BOUNDARY_EPSILON = 1e-9


def find_clique_edges(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Return each clique member's ``node``, in-clique ``partners`` count and ``root`` (min node).

    ``vectors`` has one row per ``node``, with its ``copies``, ``vector`` and ``filter``. Vectors
    are grouped by filter and dimension, and those close to a group's centroid form its clique.
    """
    normalized = vectors.selectExpr(
        "node",
        "copies",
        "concat(filter, ':', size(vector)) AS crowd",
        "aggregate(vector, 0D, (n, x) -> hypot(n, x), n -> transform(vector, x -> x / n)) AS unit",
    )
    normalized = materialize(normalized, "crowds")
    centroids = (
        normalized.select("crowd", posexplode("unit").alias("axis", "part"))
        .groupBy("crowd", "axis")
        .agg(F.sum("part").alias("part"))
        .groupBy("crowd")
        .agg(sort_array(collect_list(struct("axis", "part")))["part"].alias("centre"))
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2)
    min_dot = (half_angle_cosine + _BOUNDARY_EPSILON) * sqrt(
        _dot("unit", "unit") * _dot("centre", "centre")
    )
    joined = skew_join(
        many_side(normalized, "crowd", ["node"]), one_side(centroids, "crowd"), "inner"
    )
    members = joined.filter(_dot("unit", "centre") > min_dot).select(
        "node", "copies", "crowd"
    )
    cliques = with_group_aggregates(
        members, ["crowd"], root=F.min("node"), total=F.sum("copies")
    )
    return materialize(
        cliques.selectExpr("node", "total - copies AS partners", "root"), "cliques"
    )


def _dot(left: str, right: str) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
