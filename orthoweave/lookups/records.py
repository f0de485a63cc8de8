"""Look up lists of public identifiers using only a published release."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orthoweave.catalog.model import Catalog
from orthoweave.operators.columns import select_columns, require_columns
from orthoweave.operators.joins import many_side, skew_join
from orthoweave.plans.mapping import MAPPING_KEY_COLUMNS
from orthoweave.plans.release import DATASETS, Release, get_key_columns


def look_up_release(
    spark: SparkSession,
    release: Release,
    requests: Mapping[str, DataFrame],
    catalog: Catalog,
) -> DataFrame:
    """Look up the requests for each catalog route in that route's dataset.

    Requests have a ``list_id`` and an ``identifier``, which is matched exactly as a string.
    Duplicate requests and null identifiers are dropped. Each request returns every matching row
    with ``found`` true, or one row with ``found`` false. Columns missing from a route's dataset
    are null.
    """
    datasets = {name: release.dataset(spark, name) for name in DATASETS}
    route_dfs = [
        _join_requests(
            datasets[catalog.route(name).dataset], catalog, name, requests_df
        ).withColumn("route", lit(name))
        for name, requests_df in requests.items()
    ]
    # Include the empty datasets so the output schema does not depend on the routes requested.
    dfs = [*route_dfs, *(df.limit(0) for df in datasets.values())]
    result_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    leading_columns = ["route", "list_id", "identifier", "found", *MAPPING_KEY_COLUMNS]
    return select_columns(result_df, [*leading_columns, *catalog.display_columns])


def look_up_records(
    records_df: DataFrame, catalog: Catalog, route: str, identifiers_df: DataFrame
) -> DataFrame:
    """Look up identifiers in a published dataset and return its available display columns.

    ``identifiers_df`` has a single column, matched as a string, and any number of rows. Each
    distinct value appears as ``identifier``: once per matching row, or once with nulls if unmatched.
    """
    display_columns = [
        name for name in catalog.display_columns if name in records_df.columns
    ]
    joined_df = _join_requests(
        records_df, catalog, route, identifiers_df.toDF("identifier")
    )
    return select_columns(joined_df, ["identifier", *display_columns])


def _join_requests(
    records_df: DataFrame, catalog: Catalog, route: str, requests_df: DataFrame
) -> DataFrame:
    public_id = catalog.route(route).public_id
    require_columns(records_df, [public_id], "The dataset")
    keyed_df = records_df.withColumn("_public_id", col(public_id).cast("string"))
    cleaned_df = requests_df.withColumn("identifier", col("identifier").cast("string"))
    cleaned_df = cleaned_df.dropna(subset="identifier")
    joined_df = skew_join(
        many_side(
            cleaned_df.distinct(), "identifier", cleaned_df.columns, like=cleaned_df
        ),
        many_side(keyed_df, "_public_id", get_key_columns(records_df)),
    )
    return joined_df.withColumn("found", col("_public_id").isNotNull())
