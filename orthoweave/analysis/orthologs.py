"""Gene pair reports derived from ortholog calls. The genes need not exist in the gene tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    min_by,
    row_number,
    sort_array,
    when,
)

from orthoweave.functions.text import comma_items
from orthoweave.operators.joins import one_side
from orthoweave.operators.star import StarJoin
from orthoweave.runtime.workspace import materialize
from orthoweave.sources import SPECIES, Origin, Sources

_GENE_PAIR_KEYS = ["mouse_gene_id", "human_gene_id"]


def ortholog_cardinality(spark: SparkSession, origin: Origin) -> DataFrame:
    """Classify each distinct gene pair by its mouse-to-human cardinality.

    'one_to_many' means the mouse gene has multiple human orthologs and the human gene has only one
    mouse ortholog.
    """
    calls = Sources(spark, origin).plain("ortholog").select(*_GENE_PAIR_KEYS).dropna()
    pairs = calls.groupBy(*_GENE_PAIR_KEYS).agg(count("*").alias("calls"))
    star = StarJoin.around(pairs, *_GENE_PAIR_KEYS, like=calls)
    for species in SPECIES:
        gene_key = species.gene_key
        partner_counts = pairs.groupBy(gene_key).agg(
            count("*").alias(f"{species.other.name}_partners")
        )
        star = star.attach(gene_key, one_side(partner_counts, gene_key), "inner")
    return star.rows.selectExpr(
        *_GENE_PAIR_KEYS,
        "calls",
        "human_partners",
        "mouse_partners",
        "if(mouse_partners > 1, 'many', 'one') || '_to_' || if(human_partners > 1, 'many', 'one')"
        " AS pair_type",
    )


def reciprocal_best_orthologs(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return a one-to-one mapping of pairs with more support than any other pair of either gene.

    ``rival_support`` is the highest support among those other pairs. Ties for best are excluded.
    """
    pairs = (
        Sources(spark, origin)
        .plain("ortholog")
        .select(*_GENE_PAIR_KEYS, "support_count")
        .dropna()
        .groupBy(*_GENE_PAIR_KEYS)
        .agg(F.max("support_count").alias("support"))
    )

    def get_best_pairs(gene_key: str, partner_key: str) -> DataFrame:
        # Each task keeps only its top two rows per gene before the shuffle, which limits skew.
        rank = row_number().over(
            Window.partitionBy(gene_key).orderBy(desc("support"), partner_key)
        )
        return (
            pairs.withColumn("place", rank)
            .filter("place <= 2")
            .groupBy(gene_key)
            .agg(
                min_by(partner_key, "place").alias(partner_key),
                F.max("support").alias("support_count"),
                F.max(when(col("place") == 2, col("support"))).alias(
                    f"rival_of_{gene_key}"
                ),
            )
        )

    rival_support = greatest(*(f"rival_of_{gene_key}" for gene_key in _GENE_PAIR_KEYS))
    return (
        get_best_pairs(*_GENE_PAIR_KEYS)
        .join(
            get_best_pairs(*reversed(_GENE_PAIR_KEYS)),
            [*_GENE_PAIR_KEYS, "support_count"],
        )
        .select(*_GENE_PAIR_KEYS, "support_count", rival_support.alias("rival_support"))
        .filter("rival_support IS NULL OR rival_support < support_count")
    )


def support_method_agreement(spark: SparkSession, origin: Origin) -> DataFrame:
    """Compute the shared call count and Jaccard index for each pair of prediction methods.

    Calls are pre-aggregated by ``support``, which has far fewer distinct values than there are
    calls. Only methods that co-occur in a ``support`` value are paired.
    """
    support_counts = Sources(spark, origin).plain("ortholog").groupBy("support").count()
    # Include self-pairs to get each method's total call count.
    pair_counts = materialize(
        support_counts.select(
            "count", sort_array(comma_items("support")).alias("methods")
        )
        .selectExpr("count", "methods", "posexplode(methods) AS (place, method_a)")
        .selectExpr(
            "count",
            "method_a",
            "explode(slice(methods, place + 1, size(methods))) AS method_b",
        )
        .groupBy("method_a", "method_b")
        .agg(F.sum("count").alias("calls_both")),
        "methods",
    )
    agreement = StarJoin.around(
        pair_counts.filter("method_a < method_b"), "method_a", "method_b"
    )
    self_pairs = pair_counts.filter("method_a = method_b")
    for side in "ab":
        method_key = f"method_{side}"
        method_totals = self_pairs.selectExpr(method_key, f"calls_both AS calls_{side}")
        agreement = agreement.attach(
            method_key, one_side(method_totals, method_key), "inner"
        )
    return agreement.rows.selectExpr(
        "method_a",
        "method_b",
        "calls_a",
        "calls_b",
        "calls_both",
        "calls_both / (calls_a + calls_b - calls_both) AS jaccard",
    )
