"""Builders for small test extracts. All genes, names and accessions are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orthoweave.sources.extracts import TABLE_SCHEMAS
from orthoweave.sources.registry import CONSTRAINT_SCORES

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)

# Synthetic, deliberately malformed strings.
EDGE_CASE_TEXTS = (
    "",
    " ",
    "null",
    'a "quoted", text|with\\marks\\',
    "tab\tand\nline\r\nbreaks\r",
    "Zölmér α-Subunit 2",
    "ＡＢ",
    "𝒜b",
    "long name " * 300,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_extracts(folder: Path | str, **tables: Iterable[Mapping]) -> str:
    """Write every extract table. Omitted tables are empty and omitted columns are null."""
    for name in TABLE_SCHEMAS:
        append_file(folder, name, tables.get(name, []))
    return str(folder)


def append_file(folder: Path | str, table: str, rows: Iterable[Mapping]) -> Path:
    """Append rows to a table as a new Parquet part file and return its path."""
    columns = (column.split() for column in TABLE_SCHEMAS[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a temporary name, then rename, so streaming readers never see a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_arriving")
    return (table_dir / "_arriving").rename(part_file)


def records(columns: str, *rows: Sequence) -> list[dict]:
    """Build row dicts from space-separated column names and tuples of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def records_with_ids(columns: str, rows: Iterable[Sequence]) -> list[dict]:
    """Build row dicts like :func:`records`, adding a sequential ``id``."""
    return [{"id": row_id, **row} for row_id, row in enumerate(records(columns, *rows))]


class EdgeCaseTables:
    """Generates dirty, skewed tables: one hot value makes up a third of each foreign key column."""

    def __init__(self, seed: int, size: int = 90):
        self.random = random.Random(seed)
        self.size = size
        self.ids = [-7, 0, 2**40, *range(1, size - 2)]

    def write(self, folder: Path | str) -> str:
        species = ("mouse", "human", "Mouse")
        providers = (
            "achilles_gene_effect",
            "clingen",
            "hgnc_gene",
            "idg",
            "pharos",
            "IDG",
        )
        entries = self._entries()
        changes = self._changes()
        return write_extracts(
            folder,
            mouse_gene=self._mouse_genes(),
            human_gene=self._genes("hgnc_acc_id"),
            ortholog=self._rows(**self._call()),
            fusil=self._bins(),
            viability=self._parts("stage", ("adult", "embryo", "Adult"), self._tests),
            gene_synonym=self._parts("species", species, self._synonyms),
            gene_synonym_relation=self._parts("species", species, self._links),
            mapping_filter=self._parts(
                "species", species, lambda: self._rows(gene_id=self._key())
            ),
            gnomad_plof=self._rows(
                human_gene_id=self._key(),
                **dict.fromkeys(CONSTRAINT_SCORES, self._score),
            ),
            human_annotation=self._parts("provider", providers, self._annotations),
            gene_list_entry=entries + entries[:9] + entries[:1] * 30,
            ortholog_change=changes + changes[:9],
        )

    def _rows(self, ids: Iterable[int] = (), **generators: Callable) -> list[dict]:
        return [
            {
                "id": row_id,
                **{column: generate() for column, generate in generators.items()},
            }
            for row_id in ids or self.ids
        ]

    def _parts(
        self, column: str, values: Sequence[str], make_rows: Callable
    ) -> list[dict]:
        return [{**row, column: value} for value in values for row in make_rows()]

    def _any(self, *values) -> Callable:
        return lambda: self.random.choice(values)

    def _key(self) -> Callable:
        """Return a foreign key sampler: one hot key a third of the time, some nulls and orphans."""
        base_keys = [*self.ids, *[None] * 6, 777, 777, 888]
        return self._any(
            *base_keys, *[self.random.choice(self.ids)] * (len(base_keys) // 2)
        )

    def _accession(self) -> str | None:
        number = self.random.randrange(self.size)
        return self.random.choice(
            [f"ACC:{number}"] * 12 + [f" acc:{number}", "ACC:0", "", None]
        )

    def _name(self) -> str | None:
        name = "".join(self.random.choices("abcÉ𝒜1", k=self.random.randint(1, 3)))
        edge_case = self.random.choice(EDGE_CASE_TEXTS)
        return self.random.choice(
            [name] * 6 + [f" {name.upper()} ", "no name", edge_case, None]
        )

    def _score(self) -> float | None:
        score = round(self.random.uniform(-1, 2), 1)
        return self.random.choice(
            [score] * 9 + [0.5] * 5 + [None, math.nan, math.inf, -math.inf]
        )

    def _time(self) -> datetime:
        return START_TIME + timedelta(
            hours=12 * self.random.randrange(8), microseconds=-1
        )

    def _genes(self, accession_column: str) -> list[dict]:
        return self._rows(
            **{accession_column: self._accession},
            ensembl_gene_acc_id=self._accession,
            symbol=self._name,
            name=self._name,
        )

    def _mouse_genes(self) -> list[dict]:
        loci = self._rows(
            mgi_chromosome=self._any("1", "1", "1", "X", "x", None),
            mgi_start=self._any(None, *range(2**33, 2**33 + 400, 10)),
            length=self._any(-5, 0, 10, 25, 300, 10**9),
            type=self._any("gene", "Gene", "", None),
        )
        return [
            {**gene, **locus, "mgi_stop": (locus["mgi_start"] or 0) + locus["length"]}
            for gene, locus in zip(self._genes("mgi_gene_acc_id"), loci, strict=True)
        ]

    def _call(self) -> dict[str, Callable]:
        generate_flag = self._any("max", "not_max", "MAX", None)
        return {
            "mouse_gene_id": self._key(),
            "human_gene_id": self._key(),
            "category": self._any("GOOD", "LOW", "good ", None),
            "is_max_human_to_mouse": generate_flag,
            "is_max_mouse_to_human": generate_flag,
            "support": self._any(
                "Elm,Fir", " fir ,ELM,,elm", "Élm,Oak,Fir", "Oak", ",", None
            ),
            "support_count": self._any(0, 1, 2, 2, 3, -1, None),
        }

    def _bins(self) -> list[dict]:
        return self._rows(
            ortholog_id=self._key(),
            mouse_gene_id=self._key(),
            bin=self._name,
            bin_code=self._any("CL", "CL", "DL", "VN", "cl", "", None),
        )

    def _tests(self) -> list[dict]:
        return self._rows(
            range(2 * self.size),
            mouse_gene_id=self._key(),
            allele_accession_id=self._any(
                None, "", *(f"AL:{number}" for number in range(12))
            ),
            allele_symbol=self._any("ko1", "ko1", "KO1", None),
            category=self._any(
                "lethal", "subviable", "viable", "viable", " Lethal", "?", "", None
            ),
        )

    def _synonyms(self) -> list[dict]:
        return self._rows(synonym=self._name, gene_acc_id=self._accession)

    def _links(self) -> list[dict]:
        relations = self._rows(gene_id=self._key(), synonym_id=self._key())
        return relations + [{"gene_id": 1, "synonym_id": 2}] * 20

    def _annotations(self) -> list[dict]:
        return self._rows(
            human_gene_id=self._key(),
            mean_gene_effect=self._score,
            haploinsufficiency=self._any("sufficient", "", None),
            triplosensitivity=self._any("none", None),
            location_sortable=self._any(
                "07q21.3", "07p1", "7q1", "Xp11", "xq2", "unplaced", None
            ),
            locus_group=self._any("protein coding", None),
            family=self._any("kinase", "Kinase", None),
            tdl=self._any("dark", "clinical", None),
        )

    def _entries(self) -> list[dict]:
        entries = self._rows(
            range(3 * self.size),
            list_id=self._any(1, 1, 1, 2, 3, 4, 5, 2**40),
            species=self._any("mouse", "mouse", "human", "human", "human", "rat", None),
            term=lambda: self.random.choice(["ACC:0", self._accession(), self._name()]),
            submitted_at=self._time,
        )
        return [{**entry, "entry_id": entry["id"]} for entry in entries]

    def _changes(self) -> list[dict]:
        changes = self._rows(
            op=self._any("upsert", "upsert", "delete", "UPSERT"),
            changed_at=self._time,
            ortholog_id=self._key(),
            **self._call(),
        )
        keyed_changes = (
            change for change in changes if change["ortholog_id"] is not None
        )
        return [{**change, "change_id": change["id"]} for change in keyed_changes]
