"""Read gene list entries and prepare them for joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from orthoweave.operators.joins import JoinSide, many_side
from orthoweave.sources import SPECIES, Sources, Species

ENTRY_COLUMNS = ("entry_id", "list_id", "term")


def read_list_entries(sources: Sources) -> DataFrame:
    """Read the raw gene list entries, including redelivered duplicates."""
    return sources.plain("gene_list_entry")


def filter_by_species(entries_df: DataFrame, species: Species) -> DataFrame:
    """Return ``entry_id``, ``list_id`` and ``term`` for the entries of one species."""
    return entries_df.filter(col("species") == species.name).select(*ENTRY_COLUMNS)


def deduplicate_for_join(entries_df: DataFrame, join_key: str = "term") -> JoinSide:
    """Deduplicate the entries and prepare them for a join on a non-unique key."""
    return many_side(entries_df.distinct(), join_key, ["entry_id"], like=entries_df)


def species_join_key(name: Column | str) -> Column:
    """Build a composite join key from ``species`` and a name; null for an unknown species."""
    is_known_species = col("species").isin([species.name for species in SPECIES])
    return when(is_known_species, concat("species", lit(":"), name))
