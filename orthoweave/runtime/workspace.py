"""Scratch space on storage shared by all executors.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. Unlike cached blocks,
they survive executor loss and give Spark accurate size statistics for downstream planning. They
are deleted when the application ends or the enclosing :class:`ScratchTables` context exits.
"""

from __future__ import annotations

import re
import uuid
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from orthoweave.runtime.session import is_local, fits_broadcast_threshold

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_scratch_tables: ContextVar[ScratchTables | None] = ContextVar(
    "scratch_tables", default=None
)


class ScratchTables:
    """Context manager that tracks tables created by :func:`materialize` and deletes them on exit.

    >>> with ScratchTables():
    ...     ranked(genes).write.parquet(folder)
    """

    def __enter__(self) -> ScratchTables:
        self._folders: dict[DataFrame, str] = {}
        self._outer = _active_scratch_tables.get()
        _active_scratch_tables.set(self)
        return self

    def __exit__(self, *exc_info) -> None:
        _active_scratch_tables.set(self._outer)
        self.drop_all_but()

    def drop_all_but(self, *tables_to_keep: DataFrame) -> None:
        """Delete all tracked tables except ``tables_to_keep``, as returned by ``materialize``."""
        for table in self._folders.keys() - set(tables_to_keep):
            file_system, path = _resolve_hadoop_path(
                table.sparkSession, self._folders.pop(table)
            )
            if file_system.delete(path, True):
                file_system.cancelDeleteOnExit(path)

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude ``table`` from cleanup, passing ownership to the enclosing context, if any."""
        folder = self._folders.pop(table)
        if self._outer:
            self._outer._folders[table] = folder
        return table


def child_path(parent: str, name: str) -> str:
    """Join ``parent`` and ``name`` on any file system. An empty parent is the working directory."""
    return f"{str(parent).rstrip('/')}/{name}" if parent else name


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that resolves without the session's file system settings."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary folder that is deleted when the application ends."""
    folder = child_path(_shared_folder(spark), f"orthoweave-{label}-{uuid.uuid4().hex}")
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, label: str
) -> str:
    """Return ``output_folder``, or a new scratch folder for temporary output if it is None."""
    return (
        create_scratch_folder(spark, label) if output_folder is None else output_folder
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, label)
    path = child_path(folder, "rows")
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(escape_glob_path(path))
    if scratch_tables := _active_scratch_tables.get():
        scratch_tables._folders[table] = folder
    return table


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, read from the Parquet footers."""
    materialized_df = materialize(df, label)
    return materialized_df, materialized_df.count()


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` unless its input is small enough that recomputing it is cheaper."""
    return df if fits_broadcast_threshold(df) else materialize(df, label)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def list_folder(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted entry names in ``parent``, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, parent)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a committed write."""
    file_system, marker = _resolve_hadoop_path(spark, child_path(folder, "_SUCCESS"))
    return file_system.exists(marker)


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    # In local mode all tasks run in this process, so they share the SparkFiles root directory.
    return f"file:{SparkFiles.getRootDirectory()}"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
