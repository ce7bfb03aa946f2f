"""Versioned Parquet tables with atomic multi-table commits.

Writers only ever add folders. A small JSON manifest lists the folders that make up each table, and a change becomes
visible when the next manifest is committed::

    <root>/cliente/part-<random>/*.parquet
    <root>/pedido/part-<random>/slice=<n>/*.parquet
    <root>/_versions/0000000007.json

As a result, readers never see a partial load, a failed job can be rerun without cleanup, and an append writes only
the new rows. The manifest also stores *marks*: small metadata values, such as the last assigned ID or the last
applied micro-batch, that must be committed atomically with the data.

A store supports one writer at a time. If two overlap, the second to commit fails with ``FileExistsError``.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract, xxhash64

from tillmart.schema import Table
from tillmart.sources.files import Location, OwnFolder
from tillmart.sources.scratch import (
    COMPACT_WRITE_OPTIONS,
    new_scratch_folder,
    scratch_scope,
)

log = logging.getLogger(__name__)

VERSIONS_FOLDER = "_versions"

_FOLDER_NAME_PATTERN = "part-[0-9a-f]{32}(?:/slice=-?[0-9]+)?"

# Session config keys and defaults for sizing slices (range or hash partitions). Values may change between writes.
IDS_PER_SLICE = "spark.tillmart.idsPerSlice"
_DEFAULT_IDS = "10000000"
HASH_SLICES = "spark.tillmart.hashSlices"
_DEFAULT_HASH_SLICES = "16"

# Inputs with more files than this are rebalanced by slice before writing.
_FILE_COUNT_THRESHOLD = 256

Transform = Callable[[DataFrame], DataFrame]


def validate_name(name: str) -> str:
    """Return ``name`` if it is safe to use in paths and SQL, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a plain name: use a letter, then letters, digits and underscores"
        )
    return name


def get_append_name(df: DataFrame) -> Column:
    """Return a column with the store folder each scanned row was written to, or an empty string for external rows."""
    if not any(re.search(_FOLDER_NAME_PATTERN, path) for path in df.inputFiles()):
        return lit("")
    return regexp_extract("_metadata.file_path", f"/({_FOLDER_NAME_PATTERN})/", 1)


class Snapshot:
    """A view of the tables at one version, isolated from later writes."""

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        folders: dict[str, list[str]],
        marks: dict[str, Any],
    ):
        self.spark = spark
        self.version = version
        self.folders = folders
        self.marks = marks
        self._scans: dict[tuple, DataFrame] = {}

    def __contains__(self, table: Table) -> bool:
        return table.name in self.folders

    def read(self, table: Table | str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema from its files if given only a name."""
        name = table if isinstance(table, str) else table.name
        if name not in self.folders:
            raise LookupError(f"there is no table {name}; found {sorted(self.folders)}")
        if isinstance(table, str):
            return self.spark.read.parquet(*self.folders[name])
        return self.read_folders(table, self.folders[name])

    def read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        """Read the given folders of a table. Folders are immutable, so their file listing is cached."""
        if not folders:
            return table.empty(self.spark)
        cache_key = (table, *folders)
        if cache_key not in self._scans:
            df = self.spark.read.schema(table.ddl).parquet(*folders)
            self._scans[cache_key] = (
                df.select(*table.columns) if table.partitioned_by else df
            )
        return self._scans[cache_key]

    def read_slices(self, table: Table, slice_ids: Sequence[int]) -> DataFrame:
        """Read the given slices of a table with a fixed ``slice_width``, pruning the others before listing files."""
        suffixes = tuple(f"/slice={slice_id}" for slice_id in slice_ids)
        folders = [
            path
            for path in self.folders[table.name]
            if path.endswith(suffixes) or "=" not in _get_managed_folder_name(path)
        ]
        return self.read_folders(table, folders).filter(
            _slice_id_column(table, table.slice_width).isin(*slice_ids)
        )

    def folders_holding(self, table: Table, filter_fn: Transform) -> list[str]:
        """Return the table's folders that may contain rows selected by ``filter_fn``."""
        folders = self.folders[table.name]
        if len(folders) < 2:
            return folders
        name = get_append_name(self.read(table))
        matched = {
            row[0]
            for row in filter_fn(self.read(table).withColumn("_in", name))
            .select("_in")
            .distinct()
            .collect()
        }
        return [
            folder for folder in folders if _get_managed_folder_name(folder) in matched
        ]

    def row_counts(self, tables: Sequence[Table]) -> dict[str, int]:
        """Log and return each table's row count, using a single job that reads only Parquet footers."""
        tagged_dfs = (
            self.read(table).selectExpr(f"{index} AS number")
            for index, table in enumerate(tables)
        )
        counts_by_index = dict(
            reduce(DataFrame.union, tagged_dfs).groupBy("number").count().collect()
        )
        counts = {
            table.name: counts_by_index.get(index, 0)
            for index, table in enumerate(tables)
        }
        for name, count in counts.items():
            log.info("%s has %d rows", name, count)
        return counts


class Draft(Snapshot):
    """The uncommitted next version of a store. It reads its own writes, which are invisible to other readers."""

    def __init__(self, root: str, base: Snapshot):
        super().__init__(
            base.spark, base.version + 1, dict(base.folders), dict(base.marks)
        )
        self._root = root
        self._written: list[OwnFolder] = []

    def create(self, *tables: Table) -> None:
        """Create empty tables if they don't already exist."""
        for table in tables:
            self.folders.setdefault(validate_name(table.name), [])

    def adopt(self, source: Snapshot, *tables: Table) -> None:
        """Shallow-clone tables from ``source``. Its files are referenced, never copied or modified."""
        for table in tables:
            self.folders[table.name] = source.folders[table.name]

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with ``df``, creating the table if it doesn't exist."""
        self.folders[table.name] = self._write(table, df)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table, creating the table if it doesn't exist, and return the written rows."""
        if table.partitioned_by:
            raise ValueError(f"{table.name} is partitioned and can only be replaced")
        new_folders = self._write(table, df)
        self.folders[table.name] = [*self.folders.get(table.name, []), *new_folders]
        return self.read_folders(table, new_folders)

    def rewrite(self, table: Table, folders: list[str], transform: Transform) -> None:
        """Apply ``transform`` to the rows in ``folders`` and replace those folders with new ones (copy-on-write)."""
        if folders:
            added = self._write(table, transform(self.read_folders(table, folders)))
            removed = set(folders)
            self.folders[table.name] = [
                *(path for path in self.folders[table.name] if path not in removed),
                *added,
            ]

    def discard(self) -> None:
        """Delete the folders written by this draft."""
        for folder in self._written:
            folder.remove()

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        folder = OwnFolder(
            self.spark, f"{self._root}/{validate_name(table.name)}", "part"
        )
        self._written.append(folder)
        typed_df = df.selectExpr(
            *(_build_cast_sql(table, column) for column in table.columns)
        )
        options = COMPACT_WRITE_OPTIONS if table.compact else {}
        if not table.sliced_by:
            typed_df.write.options(**options).partitionBy(
                *table.partitioned_by
            ).parquet(str(folder))
            return [str(folder)]
        sliced_df = typed_df.withColumn("slice", self._slice(table))
        if _may_write_many_small_files(table, df):
            # Rebalancing keeps the file count per slice low while still splitting large slices across tasks.
            sliced_df = sliced_df.hint("rebalance", "slice")
        # Fixed-width slices are read in full, and sorting by slice ID alone is several times faster.
        sliced_df = sliced_df.sortWithinPartitions(
            "slice", *([] if table.slice_width else [table.sliced_by])
        )
        sliced_df.write.options(**options).partitionBy("slice").parquet(str(folder))
        return [
            f"{folder}/{name}"
            for name in sorted(folder.names())
            if name.startswith("slice=")
        ]

    def _slice(self, table: Table) -> Column:
        if table.types[table.sliced_by] == "string":
            num_slices = int(self.spark.conf.get(HASH_SLICES, _DEFAULT_HASH_SLICES))
            return pmod(xxhash64(table.sliced_by), lit(num_slices))
        return _slice_id_column(
            table,
            table.slice_width or int(self.spark.conf.get(IDS_PER_SLICE, _DEFAULT_IDS)),
        )


def _may_write_many_small_files(table: Table, df: DataFrame) -> bool:
    """Return whether writing ``df`` with its current partitioning could produce many small files."""
    if table.slice_width:
        return False
    return (
        table.types[table.sliced_by] == "string"
        or not 0 < len(df.inputFiles()) <= _FILE_COUNT_THRESHOLD
    )


def _slice_id_column(table: Table, width: int) -> Column:
    return F.expr(f"{table.sliced_by} DIV {width}")


def _get_managed_folder_name(folder: str) -> str:
    """Return the name of a store-managed folder or slice, or an empty string for an external folder."""
    match = re.search(f"/({_FOLDER_NAME_PATTERN})$", folder)
    return match[1] if match else ""


def _build_cast_sql(table: Table, column: str) -> str:
    """Build SQL that casts a column to its declared type and fails the write on a NOT NULL violation."""
    expr = f"CAST(`{column}` AS {table.types[column]})"
    if column in table.not_null:
        expr = (
            f"coalesce({expr}, raise_error('{table.name}.{column} must not be null'))"
        )
    return f"{expr} AS `{column}`"


class Store:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(Location(spark, root))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty temporary store that is deleted when the application exits."""
        return cls(spark, new_scratch_folder(spark, "store"))

    @classmethod
    def branch(cls, source: Snapshot, *tables: Table) -> Store:
        """Shallow-clone tables from ``source`` into a scratch store, so a job can run without modifying the source."""
        store = cls.scratch(source.spark)
        with store.transaction() as draft:
            draft.adopt(source, *tables)
        return store

    def versions(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        names = Location(self.spark, f"{self.root}/{VERSIONS_FOLDER}").names()
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def at(self, version: int) -> Snapshot:
        """Return a snapshot of the tables as of ``version``."""
        manifest = json.loads(self._manifest(version).read_text())
        folders = {
            name: [path if ":" in path else f"{self.root}/{path}" for path in paths]
            for name, paths in manifest["tables"].items()
        }
        return Snapshot(self.spark, version, folders, manifest["marks"])

    def current(self) -> Snapshot:
        """Return the latest snapshot, or an empty snapshot at version 0 if nothing has been committed."""
        versions = self.versions()
        return self.at(versions[-1]) if versions else Snapshot(self.spark, 0, {}, {})

    @contextmanager
    def transaction(self) -> Iterator[Draft]:
        """Commit the block's writes atomically on exit, or roll them back if it raises.

        Results materialized inside the block are deleted on exit; read the committed tables instead.
        """
        base = self.current()
        draft = Draft(self.root, base)
        try:
            with scratch_scope(self.spark):
                yield draft
        except BaseException:
            draft.discard()
            raise
        if (draft.folders, draft.marks) != (base.folders, base.marks):
            self._publish(draft)

    def create(self, *tables: Table) -> None:
        """Create empty tables if they don't already exist."""
        with self.transaction() as draft:
            draft.create(*tables)

    def save(
        self, name: str, df: DataFrame, partitioned_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the committed table."""
        table = Table.like(name, df, partitioned_by)
        with self.transaction() as draft:
            draft.replace(table, df)
        return draft.read(table)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders that no retained version references, for a retention job to delete while no writer is active."""
        retained = [self.at(version) for version in self.versions()[-keep_versions:]]
        referenced = {
            folder
            for snapshot in retained
            for folders in snapshot.folders.values()
            for folder in folders
        }
        tables = [
            f"{self.root}/{name}"
            for name in Location(self.spark, self.root).names()
            if name[0] not in "_."
        ]
        existing = {
            f"{table}/{name}"
            for table in tables
            for name in Location(self.spark, table).names()
        }
        slice_parents = {folder.rpartition("/")[0] for folder in referenced} & existing
        slices = {
            f"{folder}/{name}"
            for folder in slice_parents
            for name in Location(self.spark, folder).names()
        }
        return sorted(
            filter(
                _get_managed_folder_name,
                (existing - slice_parents | slices) - referenced,
            )
        )

    def _manifest(self, version: int) -> Location:
        return Location(
            self.spark, f"{self.root}/{VERSIONS_FOLDER}/{version:010d}.json"
        )

    def _publish(self, draft: Draft) -> None:
        # Record the store's own folders relative to its root so that the store can be copied or moved.
        tables = {
            name: [path.removeprefix(f"{self.root}/") for path in paths]
            for name, paths in draft.folders.items()
        }
        self._manifest(draft.version).create_whole(
            json.dumps({"tables": tables, "marks": draft.marks}, indent=1)
        )
