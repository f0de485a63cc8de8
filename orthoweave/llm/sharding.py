"""Shards of near-equal bytes and like metadata, as the leaves of a k-d tree.

Every node is split along the dimension in which its documents lie widest apart, at the median of
their bytes. All nodes of a level find their medians together: the cluster sums the bytes into a
histogram per node, and only the bin that holds the median is looked at again. No row moves for
that, and the tree itself has two nodes per shard. Only built-in functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    floor,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from orthoweave.functions.numbers import finite, coalesce_zero
from orthoweave.llm.corpus import document_key, long_array_literal, text_or_empty
from orthoweave.operators.groups import with_group_aggregates
from orthoweave.operators.ordering import with_exclusive_running_sum
from orthoweave.runtime.workspace import materialize

# What a document takes in a shard besides its text.
ID_BYTES = 8

# A coordinate is a step of the dimension's range, followed by a hash that settles ties.
_STEP_BITS, _TIE_BITS = 16, 46
_POSITION_UPPER_BOUND = 2 ** (_STEP_BITS + _TIE_BITS)
_HISTOGRAM_BINS = 2**12


@dataclass(frozen=True)
class ShardSettings:
    """Either the number of ``shards`` or, without it, the ``target_bytes`` of one.

    Each cut lies within half a document, or within ``tolerance`` of a shard, of the true median.
    Equal texts count as one document and stay together, unless they would take more than
    ``max_group_share`` of a shard.
    """

    shards: int | None = None
    target_bytes: int = 2**30
    tolerance: float = 0.005
    max_group_share: float = 0.25


@dataclass
class _KdTreeNode:
    """A box that is to become ``leaves`` shards. A leaf is its own left child and has no cut."""

    first_shard: int
    leaves: int
    left_child: int
    dimension: int = 0
    cut: int = _POSITION_UPPER_BOUND
    # While the median is sought: the range that holds it, and the bytes in that range before it.
    low: int = 0
    high: int = -1
    wanted: int = 0


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    settings: ShardSettings = ShardSettings(),
    carry: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Per row: ``key``, ``size``, ``shard`` from 0, and ``slot``, its place there by ``doc_id``.

    A row's size is the UTF-8 bytes of its text, none if null, plus ``ID_BYTES``. Numeric
    ``dimensions`` are scaled to their range in the corpus, with null and non-finite values lowest;
    any others are categories, of which null is one. Rows that tie in a dimension are split by a
    hash, so any number of them is spread evenly, but rows equal in id, text and dimensions stay
    together. Shards stay empty where documents are too few or too large, and an empty corpus gives
    no rows. The columns in ``carry`` come along in the struct ``doc``.
    """
    measured = docs.select(
        struct(*carry).alias("doc"),
        document_key().alias("key"),
        (octet_length(text_or_empty()).cast("long") + ID_BYTES).alias("size"),
        array(*(_to_coordinate(docs, dimension) for dimension in dimensions)).alias(
            "values"
        ),
    )
    measured = materialize(measured, "shard-sizes")
    values = [col("values")[n] for n in range(len(dimensions))]
    total, lows, highs = measured.agg(
        coalesce_zero(F.sum("size")), *_bounding_box_aggregates(values)
    ).first()
    shards = settings.shards or max(1, math.ceil(total / settings.target_bytes))

    points = _with_positions(
        measured, list(zip(lows, highs)), settings.max_group_share * total / shards
    )
    tree = _build_kd_tree(
        points, len(dimensions), shards, settings.tolerance * total / shards
    )
    shard = long_array_literal(node.first_shard for node in tree)[
        _find_leaf(tree)
    ].cast("int")
    placed = points.select("doc", "key", "size", shard.alias("shard"))
    return with_exclusive_running_sum(placed, ["shard"], ["key"], lit(1), "slot")


def write_shards(docs: DataFrame, assigned: DataFrame, folder: str) -> None:
    """Write the documents to a new ``folder``, in slot order, as one Parquet file per shard.

    The files lie in folders ``shard=N`` and have a struct ``doc`` with all columns of ``docs``.
    """
    shards = assigned.groupBy("key").agg(F.min("shard").alias("shard"))
    keyed = docs.select(document_key().alias("key"), struct("*").alias("doc"))
    dealt = (
        keyed.join(shards, "key")
        .repartition("shard")
        .sortWithinPartitions("shard", "key")
    )
    dealt.drop("key").write.partitionBy("shard").parquet(folder)


def _to_coordinate(docs: DataFrame, dimension: Column | str) -> Column:
    dimension = col(dimension) if isinstance(dimension, str) else dimension
    if isinstance(docs.select(dimension).schema[0].dataType, NumericType):
        return finite(dimension.cast("double"))
    return xxhash64(dimension).cast("double")


def _bounding_box_aggregates(coordinates: Sequence[Column]) -> list[Column]:
    """Aggregates: the list of the least and the list of the greatest of each coordinate."""
    return [array(*map(extreme, coordinates)) for extreme in (F.min, F.max)]


def _with_positions(
    measured: DataFrame,
    ranges: Sequence[tuple[float | None, float | None]],
    group_bytes: float,
) -> DataFrame:
    """Add each row's ``place``. Equal texts of up to ``group_bytes`` in all share one."""
    grouped = with_group_aggregates(
        measured.withColumn("digest", col("key.digest")),
        ["digest"],
        group_size=F.sum("size"),
        group_values=F.min("values"),
    )
    together = col("group_size") <= group_bytes
    values = when(together, col("group_values")).otherwise(col("values"))
    tie = xxhash64("digest", when(~together, col("key.doc_id")))

    def coordinate(number: int, low: float | None, high: float | None) -> Column:
        share = (
            (values[number] / 2 - low / 2) / (high / 2 - low / 2)
            if low != high
            else lit(0)
        )
        step = coalesce_zero(floor(share * (2**_STEP_BITS - 1))).cast("long")
        return shiftleft(step, _TIE_BITS) + shiftrightunsigned(tie, 64 - _TIE_BITS)

    place = array(*(coordinate(number, *ends) for number, ends in enumerate(ranges)))
    return materialize(
        grouped.select("doc", "key", "size", place.alias("place")), "shard-points"
    )


def _build_kd_tree(
    points: DataFrame, dimensions: int, shards: int, slack: float
) -> list[_KdTreeNode]:
    tree = [_KdTreeNode(first_shard=0, leaves=shards, left_child=0)]
    level = tree[:]
    while level := [node for node in level if node.leaves > 1]:
        located = points.select("size", "place", _find_leaf(tree).alias("node"))
        coordinates = [col("place")[n] for n in range(dimensions)]
        boxes = located.groupBy("node").agg(
            F.sum("size"), *_bounding_box_aggregates(coordinates)
        )
        for number, size, lows, highs in boxes.collect():
            if (node := tree[number]).leaves > 1:
                node.dimension = max(
                    range(dimensions), key=lambda n: highs[n] - lows[n]
                )
                node.low, node.high = lows[node.dimension], highs[node.dimension]
                node.wanted = size * (node.leaves // 2) // node.leaves
        while any(node.low <= node.high for node in level):
            _refine_medians(located, tree, slack)

        first_new = len(tree)
        for node in level:
            node.left_child, half = len(tree), node.leaves // 2
            tree.append(_KdTreeNode(node.first_shard, half, left_child=len(tree)))
            tree.append(
                _KdTreeNode(
                    node.first_shard + half, node.leaves - half, left_child=len(tree)
                )
            )
        level = tree[first_new:]
    return tree


def _refine_medians(
    located: DataFrame, tree: Sequence[_KdTreeNode], slack: float
) -> None:
    """Narrow each node's range to the bin with its median, and cut if that is small enough."""
    number = col("node")
    low, high = (
        long_array_literal(getattr(node, end) for node in tree)[number]
        for end in ("low", "high")
    )
    at = col("place")[long_array_literal(node.dimension for node in tree)[number]]
    inside = at.between(low, high)
    bin_width = call_function("div", high - low, lit(_HISTOGRAM_BINS)) + 1
    histogram = located.groupBy(
        "node", when(inside, call_function("div", at - low, bin_width)).alias("bin")
    ).agg(
        F.sum(when(inside, col("size"))).alias("size"),
        F.min(at).alias("low"),
        F.max(at).alias("high"),
    )
    before = F.sum("size").over(Window.partitionBy("node").orderBy("bin")) - col("size")
    medians = (
        histogram.withColumn(
            "wanted", long_array_literal(node.wanted for node in tree)[number] - before
        )
        .filter("wanted >= 0 AND wanted < size")
        .collect()
    )
    for found in medians:
        node = tree[found.node]
        node.low, node.high, node.wanted = found.low, found.high, found.wanted
        if found.low == found.high or found.size <= 2 * slack:
            node.cut = found.high + 1 if 2 * found.wanted >= found.size else found.low
            node.low, node.high = 0, -1


def _find_leaf(tree: Sequence[_KdTreeNode]) -> Column:
    """The number of the leaf in which a row's ``place`` lies."""
    children = long_array_literal(node.left_child for node in tree)
    dimensions = long_array_literal(node.dimension for node in tree)
    cuts = long_array_literal(node.cut for node in tree)

    def descend(node: Column, _: Column) -> Column:
        return children[node] + (col("place")[dimensions[node]] >= cuts[node]).cast(
            "long"
        )

    depth = len(tree).bit_length() - 1
    return aggregate(array_repeat(lit(0), depth), lit(0).cast("long"), descend)
