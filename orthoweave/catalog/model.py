"""Catalog data model and validation.

A catalog has four optional keys. ``aliases`` maps short names to sources. ``entities`` defines
display columns and the identifiers used to look up wide records. ``routes`` defines additional
lookups on a release. ``datasets`` declares datasets as trees of sources.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

from orthoweave.operators.columns import prefixed
from orthoweave.plans.release import DATASETS, GENE_RECORDS
from orthoweave.sources.registry import SOURCES


class CatalogError(ValueError):
    """Raised when the catalog is malformed or a reference cannot be resolved."""


@dataclass(frozen=True)
class Section:
    """The display columns and heading for one source."""

    table: str
    prefix: str
    display: tuple[str, ...]
    title: str = ""

    @property
    def columns(self) -> list[str]:
        return [prefixed(self.prefix, name) for name in self.display]


@dataclass(frozen=True)
class Entity:
    """A record type that users look up by the column named in ``public_id``."""

    public_id: str
    sections: tuple[Section, ...]

    @property
    def id_column(self) -> str:
        """The id column of the entity's primary source, taken from its first section."""
        return prefixed(self.sections[0].prefix, "id")

    @property
    def display_columns(self) -> list[str]:
        return [name for section in self.sections for name in section.columns]


@dataclass(frozen=True)
class Route:
    """A lookup definition: a published dataset and its lookup key column."""

    dataset: str
    public_id: str

    def __post_init__(self):
        if self.dataset not in DATASETS:
            raise CatalogError(f"A release has no dataset {self.dataset!r}")


@dataclass(frozen=True)
class SourceNode:
    """A source in a dataset's join tree.

    It is left-joined to its parent where its ``key`` equals the parent's ``parent_key`` column,
    which defaults to the parent's own key. ``exclude`` only drops columns from the output, so it
    never affects the row count.
    """

    table: str
    prefix: str
    key: str
    parent_key: str | None = None
    exclude: tuple[str, ...] = ()
    attach: tuple[SourceNode, ...] = ()

    def walk(self) -> Iterator[SourceNode]:
        """Yield this node and its descendants in pre-order, matching the dataset's column order."""
        yield self
        for child in self.attach:
            yield from child.walk()


@dataclass(frozen=True)
class Catalog:
    """A parsed catalog with aliases resolved."""

    entities: Mapping[str, Entity]
    datasets: Mapping[str, SourceNode]
    routes: Mapping[str, Route]

    @classmethod
    def load(cls, path: str | None = None) -> Catalog:
        """Load a catalog file, defaulting to the one bundled with the package."""
        file = Path(path) if path else resources.files(__package__) / "catalog.json"
        return cls.from_dict(json.loads(file.read_text(encoding="utf-8")))

    @classmethod
    def from_dict(cls, config: Mapping) -> Catalog:
        """Build a catalog, raising ``CatalogError`` for unknown aliases, sources or fields."""
        aliases = config.get("aliases", {})

        def resolve_source(table: str) -> str:
            source = aliases.get(table, table)
            if source not in SOURCES:
                raise CatalogError(
                    f"{source!r} is neither a source nor an alias of one"
                )
            return source

        def parse_section(table, display=(), **fields) -> Section:
            return Section(resolve_source(table), display=tuple(display), **fields)

        def parse_entity(public_id, sections) -> Entity:
            return Entity(
                public_id, tuple(parse_section(**fields) for fields in sections)
            )

        def parse_node(table, exclude=(), attach=(), **fields) -> SourceNode:
            children = tuple(parse_node(**child) for child in attach)
            return SourceNode(
                resolve_source(table), exclude=tuple(exclude), attach=children, **fields
            )

        for alias in aliases:
            resolve_source(alias)
        try:
            return cls(
                {
                    name: parse_entity(**fields)
                    for name, fields in config.get("entities", {}).items()
                },
                {
                    name: parse_node(**fields)
                    for name, fields in config.get("datasets", {}).items()
                },
                {
                    name: Route(**fields)
                    for name, fields in config.get("routes", {}).items()
                },
            )
        except TypeError as error:
            raise CatalogError(
                f"A catalog entry has missing or unknown fields: {error}"
            ) from error

    def entity(self, name: str) -> Entity:
        if name not in self.entities:
            raise CatalogError(f"The catalog declares no entity {name!r}")
        return self.entities[name]

    def route(self, name: str) -> Route:
        """Return the named route, falling back to a wide-record lookup by entity public id."""
        if name in self.routes:
            return self.routes[name]
        if name not in self.entities:
            raise CatalogError(f"The catalog declares no route or entity {name!r}")
        return Route(GENE_RECORDS, self.entities[name].public_id)

    def dataset(self, name: str) -> SourceNode:
        if name not in self.datasets:
            raise CatalogError(f"The catalog declares no dataset {name!r}")
        return self.datasets[name]

    @property
    def display_columns(self) -> list[str]:
        """The display columns of all entities, in catalog order."""
        return [
            name for entity in self.entities.values() for name in entity.display_columns
        ]
