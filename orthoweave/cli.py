"""Weave relational mouse and human gene tables into wide, searchable datasets."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from itertools import groupby
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orthoweave.catalog.build import build_dataset
from orthoweave.catalog.model import Catalog
from orthoweave.changes.pending import ChangeFeedOverlay
from orthoweave.jobs import (
    CURRENT_STATE_READERS,
    PUBLISHERS,
    RELEASE_READERS,
    REPORTS,
    STREAMS,
)
from orthoweave.lookups.records import look_up_records
from orthoweave.plans.release import NO_LIMIT, Release, release_build
from orthoweave.quality.preview import PREVIEW_ROWS, preview_parquet
from orthoweave.quality.verification import (
    UnsoundRelease,
    require_checks_pass,
    verify_release,
)
from orthoweave.runtime.session import build_session
from orthoweave.runtime.workspace import child_path
from orthoweave.search.collection import SearchCollection, build_search_documents
from orthoweave.sinks.folders import publish
from orthoweave.sources import (
    FEEDS,
    SOURCES,
    Database,
    EvenRanges,
    ExtractFolder,
    Sources,
)
from orthoweave.sources.extracts import FILES_PER_BATCH
from orthoweave.sources.landing import LandingZone
from orthoweave.sources.splits import CLUSTER_RANGE_COUNT
from orthoweave.sources.store import Store
from orthoweave.streaming.runner import Pace

PASSWORD_ENV_VAR = "ORTHOWEAVE_DB_PASSWORD"

_TABLES = {**SOURCES, **FEEDS}

log = logging.getLogger("orthoweave")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Wrong or missing arguments end it with a usage message and status 2."""
    parser = _build_parser()
    options, unknown = parser.parse_known_args(argv)
    if unknown:
        # The words themselves are not shown, since one of them may be a password.
        parser.error(f"{len(unknown)} unrecognized argument(s)")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except UnsoundRelease as refusal:
        raise SystemExit(str(refusal)) from refusal


def release(options: argparse.Namespace) -> None:
    """Build gene_records and ortholog_mapping and replace their folders below OUTPUT."""
    spark = _create_session(options)
    release_build(spark, _create_store(options), options.output, options.limit).show(
        truncate=False
    )


def verify(options: argparse.Namespace) -> None:
    """Hold the release below OUTPUT against its sources, and fail if it is not sound."""
    checks = verify_release(
        _create_session(options), _create_store(options), options.output
    )
    require_checks_pass(checks).show(truncate=False)


def run(options: argparse.Namespace) -> None:
    """Run a batch job and write its result to a folder below OUTPUT."""
    if options.published and options.job not in RELEASE_READERS:
        raise SystemExit(
            f"Only these jobs can start from a release: {', '.join(RELEASE_READERS)}"
        )
    spark = _create_session(options)
    store = Release(options.source) if options.published else _create_store(options)
    log.info("Running %s on %s, below %s", options.job, store, options.output)
    if options.job in PUBLISHERS:
        PUBLISHERS[options.job](spark, store, options.output)
    else:
        _write(REPORTS[options.job](spark, store), options.output, options.job)


def stream(options: argparse.Namespace) -> None:
    """Keep a table current from the files that arrive in a folder of extracts."""
    pace = Pace(options.files_per_batch, options.interval)
    log.info("Following %s into %s", options.folder, options.state)
    STREAMS[options.job](_create_session(options), options.folder, options.state, pace)


def export(options: argparse.Namespace) -> None:
    """Write the current rows of a merged or streamed table as plain Parquet to OUTPUT/current."""
    _write(
        CURRENT_STATE_READERS[options.job](_create_session(options), options.state),
        options.output,
        "current",
    )


def build(options: argparse.Namespace) -> None:
    """Build a dataset that a catalog declares and write it to a folder below OUTPUT."""
    declared = Catalog.load(options.catalog).dataset(options.dataset)
    sources = Sources(_create_session(options), _create_store(options))
    log.info("Reading %s", sources.store)
    _write(build_dataset(sources, declared), options.output, options.dataset)


def sql(options: argparse.Namespace) -> None:
    """Run a query of your own over the sources; its folder below OUTPUT is named after FILE."""
    query = options.file.read_text(encoding="utf-8")
    sources = Sources(_create_session(options), _create_store(options))
    log.info("Reading %s", sources.store)
    # Sources that the query cannot be using need not exist.
    sources.create_views(
        [name for name in _TABLES if name in query.lower()], not options.plain
    )
    _write(sources.spark.sql(query), options.output, options.file.stem)


def extract(options: argparse.Namespace) -> None:
    """Copy one source or feed from a database to a folder below OUTPUT, as landing does."""
    spark = _create_session(options)
    database = _create_database(options)
    name = options.name
    log.info("Reading %s", database)
    if options.column or options.bounds:
        column = options.column or _TABLES[name].split_key
        rows = database.extract(
            spark, name, EvenRanges(column, options.ranges, options.bounds)
        )
    else:
        rows = Sources(spark, database).prefixed(name)
    _write(rows, options.output, name)


def index(options: argparse.Namespace) -> None:
    """Replace the content of a search collection with the records of a published dataset."""
    records = _create_session(options).read.parquet(options.records)
    log.info("Loading %s into a %s collection", options.records, options.format)
    SearchCollection(options.format, dict(options.option)).replace(
        build_search_documents(records)
    )


def lookup(options: argparse.Namespace) -> None:
    """Answer a list of public identifiers from published records, in the folder OUTPUT/answers."""
    spark = _create_session(options)
    shown = Catalog.load(options.catalog)
    records = spark.read.parquet(options.records)
    identifiers = spark.read.text(options.list)
    _write(
        look_up_records(records, shown, options.route, identifiers),
        options.output,
        "answers",
    )


def preview(options: argparse.Namespace) -> None:
    """Print the first rows of a Parquet dataset, one cell per line."""
    cells = preview_parquet(
        _create_session(options), options.path, options.rows, options.order_by
    )
    for row_index, row in groupby(
        sorted(cells.collect()), key=lambda cell: cell.row_index
    ):
        print(f"row {row_index}")
        for cell in row:
            print(f"  {cell.col_index:3} {cell.column_name} = {cell.value}")


def jobs(_options: argparse.Namespace) -> None:
    """List the jobs and what they do."""
    for name, job in {**PUBLISHERS, **REPORTS, **STREAMS}.items():
        print(f"{name:29} {job.__doc__.splitlines()[0]}")


def catalog(options: argparse.Namespace) -> None:
    """Check a catalog and list the columns it shows and the datasets it declares."""
    declared = Catalog.load(options.catalog)
    for name, entity in declared.entities.items():
        print(f"entity {name}, looked up by {entity.public_id}")
        for section in entity.sections:
            print(
                f"  {section.title or section.table}: {', '.join(section.columns) or '-'}"
            )
    for name, route in declared.routes.items():
        print(f"route {name}: {route.dataset}, looked up by {route.public_id}")
    for name, root in declared.datasets.items():
        print(f"dataset {name}: {', '.join(node.table for node in root.walk())}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orthoweave", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[*]; by default that of spark-submit"
    )
    parser.add_argument("--jars", help="comma-separated jars, such as a JDBC driver")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[argparse.Namespace], None]) -> argparse.ArgumentParser:
        purpose = command.__doc__
        own = commands.add_parser(command.__name__, help=purpose, description=purpose)
        own.set_defaults(command=command)
        return own

    own = add(release)
    _add_source_and_output_arguments(own)
    own.add_argument(
        "--limit", type=int, default=NO_LIMIT, help="rows per dataset; -1 for all"
    )

    _add_source_and_output_arguments(add(verify))

    own = add(run)
    own.add_argument(
        "job", choices=[*PUBLISHERS, *REPORTS], metavar="JOB", help="see 'jobs'"
    )
    _add_source_and_output_arguments(own)
    own.add_argument(
        "--published", action="store_true", help="SOURCE is the root of a release"
    )

    own = add(stream)
    own.add_argument("job", choices=STREAMS)
    own.add_argument("folder", metavar="FOLDER", help="a folder of extracts")
    own.add_argument(
        "state", metavar="STATE", help="the folder of the table and its progress"
    )
    own.add_argument(
        "--interval", help="such as '1 minute'; by default end when caught up"
    )
    own.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    own = add(export)
    own.add_argument("job", choices=CURRENT_STATE_READERS)
    own.add_argument("state", metavar="STATE", help="the folder that the job was given")
    _add_output_argument(own)

    own = add(build)
    own.add_argument("dataset", metavar="DATASET", help="see 'catalog'")
    _add_source_and_output_arguments(own)
    _add_catalog_argument(own)

    own = add(sql)
    own.add_argument("file", type=Path, metavar="FILE", help="one query in Spark SQL")
    _add_source_and_output_arguments(own)
    own.add_argument("--plain", action="store_true", help="columns have no prefixes")

    own = add(extract)
    own.add_argument("name", choices=_TABLES, metavar="NAME", help=", ".join(_TABLES))
    _add_source_and_output_arguments(own)
    own.add_argument("--column", help="read equally wide ranges of this integer column")
    own.add_argument(
        "--bounds", type=int, nargs=2, help="read equally wide ranges between these"
    )

    own = add(index)
    own.add_argument("records", metavar="RECORDS", help="a folder of a release")
    own.add_argument(
        "--format", required=True, help="the name of the service's Spark connector"
    )
    own.add_argument(
        "--option", type=_pair, action="append", default=[], metavar="NAME=VALUE"
    )

    own = add(lookup)
    own.add_argument(
        "route", metavar="ROUTE", help="an entity or a route; see 'catalog'"
    )
    own.add_argument(
        "list", metavar="LIST", help="text files with one identifier per line"
    )
    own.add_argument(
        "records", metavar="RECORDS", help="the folder of the route's dataset"
    )
    _add_output_argument(own)
    _add_catalog_argument(own)

    own = add(preview)
    own.add_argument("path", metavar="PATH")
    own.add_argument("--rows", type=int, default=PREVIEW_ROWS)
    own.add_argument("--order-by", nargs="+", default=(), metavar="COLUMN")

    add(jobs)
    _add_catalog_argument(add(catalog))
    return parser


def _add_catalog_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--catalog", help="a catalog file; by default the supplied one")


def _add_output_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "output", metavar="OUTPUT", help="a root on any Hadoop file system"
    )


def _add_source_and_output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "source", metavar="SOURCE", help="a JDBC URL or a folder of extracts"
    )
    _add_output_argument(parser)
    parser.add_argument(
        "--landed", action="store_true", help="SOURCE is from source_landing"
    )
    parser.add_argument(
        "--with-changes", action="store_true", help="apply the ortholog changes"
    )
    database = parser.add_argument_group("if SOURCE is a database")
    database.add_argument("--user")
    database.add_argument(
        "--password", help=f"safer in the variable {PASSWORD_ENV_VAR}"
    )
    database.add_argument("--jdbc-driver", metavar="CLASS")
    database.add_argument(
        "--ranges",
        type=int,
        default=CLUSTER_RANGE_COUNT,
        help="the most parallel reads of one table",
    )
    database.add_argument(
        "--table",
        type=_pair,
        action="append",
        default=[],
        metavar="SOURCE=TABLE",
        help="for a table whose name is not that of its source",
    )


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("expected a name, '=' and a value")
    return name, value


def _write(rows: DataFrame, root: str, name: str) -> None:
    log.info("Writing %s", child_path(root, name))
    publish(rows, child_path(root, name))


def _create_session(options: argparse.Namespace) -> SparkSession:
    settings = {"spark.jars": options.jars} if options.jars else None
    return build_session(master=options.master, settings=settings)


def _create_store(options: argparse.Namespace) -> Store:
    if options.source.startswith("jdbc:"):
        store = _create_database(options)
    else:
        store = (
            LandingZone(options.source)
            if options.landed
            else ExtractFolder(options.source)
        )
    return ChangeFeedOverlay(store) if options.with_changes else store


def _create_database(options: argparse.Namespace) -> Database:
    return Database(
        options.source,
        user=options.user,
        password=options.password or os.environ.get(PASSWORD_ENV_VAR),
        driver=options.jdbc_driver,
        max_ranges=options.ranges,
        table_names=dict(options.table),
    )
