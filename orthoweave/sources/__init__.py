"""The eighteen gene sources and the stores they are read from."""

from orthoweave.sources.database import Database
from orthoweave.sources.extracts import ExtractFolder
from orthoweave.sources.reader import Origin, Sources
from orthoweave.sources.registry import (
    FEEDS,
    HUMAN,
    MOUSE,
    SOURCES,
    SPECIES,
    SourceSpec,
    Species,
)
from orthoweave.sources.splits import EvenRanges, ExplicitRanges

__all__ = [
    "FEEDS",
    "HUMAN",
    "MOUSE",
    "SOURCES",
    "SPECIES",
    "Database",
    "EvenRanges",
    "ExplicitRanges",
    "ExtractFolder",
    "Origin",
    "SourceSpec",
    "Sources",
    "Species",
]
