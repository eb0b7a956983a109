"""Versioned Parquet tables with atomic commits.

Spark can't update Parquet in place, and a job interrupted while overwriting a directory loses rows. Jobs therefore
only write new directories, then commit a small version file (a manifest) that lists each table's directories:

    <root>/_versions/0000000007.json
    <root>/posts/<write>/day=2021-01-27/part-....parquet

Readers only see committed versions. Data is never overwritten or deleted. A store supports a single writer;
a concurrent writer fails on commit.
"""

import json
import logging
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_
from posixpath import basename, dirname
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdtape.files import FileSystem, bulk_file_listing
from crowdtape.operators.partitioning import filter_new_keys, repartition_if_small
from crowdtape.schemas import ID_RANGE, PartitionSpec, Table
from crowdtape.scratch import Scratch
from crowdtape.session import preferring
from crowdtape.sources.tables import TableFolder

Transform = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)

# A small amount of data can still span hundreds of files, so keep AQE from coalescing them into one task.
_SMALL_FILES_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# Compact an id range once appends spread it over more directories than this, since a lookup opens all of them.
MAX_RANGE_FOLDERS = 8
# Maximum number of id intervals that a lookup pushes down to the Parquet reader.
_MAX_ID_INTERVALS = 32


class Snapshot:
    """A store's tables as of one version. `progress` holds the checkpoints that incremental jobs resume from."""

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        tables: dict[str, dict],
        progress: dict[str, int],
    ):
        self.spark = spark
        self.version = version
        self.tables = dict(tables)
        self.progress = dict(progress)

    def folders(self, table: Table) -> list[str]:
        """Return the table's data directories."""
        return self.tables[table.name]["folders"] if table.name in self.tables else []

    def table(self, name: str) -> Table:
        """Look up the definition of a stored table, such as a study result, by name."""
        metadata = self.tables[name]
        partition = (
            PartitionSpec(*metadata["partition"]) if metadata["partition"] else None
        )
        return Table(name, StructType.fromJson(metadata["schema"]), partition=partition)

    def grown_in(self, table: Table) -> int:
        """Return the latest version that may have added rows to the table, or 0 if it was never written."""
        return (
            self.tables[table.name].get("grown_in", self.version)
            if table.name in self.tables
            else 0
        )

    def replaced_in(self, table: Table) -> int:
        """Return the latest version that created or fully replaced the table, or 0 if it was never written."""
        return (
            self.tables[table.name].get("replaced_in", 1)
            if table.name in self.tables
            else 0
        )

    def stored_schema(self, table: Table) -> StructType:
        return (
            self.table(table.name).schema if table.name in self.tables else table.schema
        )

    def read(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the table, pruned to `partitions` if given. The result is empty if the table was never written."""
        if partitions is None:
            return self._read_folders(table.schema, self.folders(table))
        partition_values = [str(value) for value in partitions]
        df = self._read_folders(table.schema, self._folders_of(table, partition_values))
        return df.filter(table.partition.value.cast("string").isin(partition_values))

    def kept_since(self, base: "Snapshot", table: Table) -> DataFrame:
        """Return the rows from the `base` snapshot that have not been rewritten since."""
        return self._read_folders(
            table.schema, sorted(set(self.folders(table)) & set(base.folders(table)))
        )

    def written_since(self, base: "Snapshot", table: Table) -> DataFrame:
        """Return the rows that were appended or rewritten since the `base` snapshot."""
        return self._read_folders(
            table.schema, sorted(set(self.folders(table)) - set(base.folders(table)))
        )

    def changes_since(
        self, base: "Snapshot", table: Table, columns: Sequence[str]
    ) -> DataFrame:
        """Return the values of `columns` that were added or removed since `base`, skipping unchanged directories."""
        added_df = self.written_since(base, table).select(
            *columns, F.lit(1).alias("_sign")
        )
        removed_df = base.written_since(self, table).select(*columns, F.lit(-1))
        net_changes_df = (
            added_df.union(removed_df)
            .groupBy(*columns)
            .agg(F.sum("_sign").alias("_balance"))
        )
        return net_changes_df.filter(F.col("_balance") != 0).drop("_balance")

    def create_views(self) -> None:
        """Register every table as a temporary view for `spark.sql`."""
        for name in self.tables:
            self.read(self.table(name)).createOrReplaceTempView(name)

    def _read_folders(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        with bulk_file_listing(self.spark):
            return self.spark.read.schema(schema).parquet(*folders)

    def _folders_of(self, table: Table, partition_values: Iterable[str]) -> list[str]:
        """Return the directories of the given partitions, plus unpartitioned ones that may also contain their rows."""
        prefix = f"{table.partition.name}="
        dir_names = {prefix + value for value in partition_values}
        return [
            f
            for f in self.folders(table)
            if basename(f) in dir_names or not basename(f).startswith(prefix)
        ]


class Transaction(Snapshot):
    """A set of changes to a store, visible to its own reads immediately and to other readers after commit.

    Every write returns the written rows, read back from storage so that later steps don't recompute
    them. Extra columns are preserved in that result but are not part of the table schema.
    """

    def __init__(self, store: "Store", base: Snapshot, scratch: Scratch):
        super().__init__(base.spark, base.version + 1, base.tables, base.progress)
        self.scratch = scratch
        self._store = store

    def added_since(self, version: int, table: Table) -> DataFrame:
        """Return a superset of the rows added after `version`, which may include stale values and duplicates.

        Rows are read from the directories they were first written to, so later rewrites don't affect the cost. If any
        of those directories has been deleted, this falls back to everything written since `version`.
        """
        snapshot, folders = self, set()
        while (insert_version := snapshot.grown_in(table)) > version:
            folders_at_insert = (
                snapshot
                if insert_version == snapshot.version
                else self._store.snapshot(insert_version)
            ).folders(table)
            snapshot = self._store.snapshot(insert_version - 1)
            folders |= set(folders_at_insert) - set(snapshot.folders(table))
        if all(map(self._store.files.exists, folders - set(self.folders(table)))):
            return self._read_folders(table.schema, sorted(folders))
        return self.written_since(self._store.snapshot(version), table)

    def attach(self, table: Table, path: str) -> None:
        """Register existing Parquet data as a table without copying it. The source files are never modified."""
        self._set_folders(
            table,
            [FileSystem(self.spark, path).qualify(path)],
            "grown_in",
            "replaced_in",
        )

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`, creating it if it doesn't exist."""
        return self._write(table, rows, [], "grown_in", "replaced_in")

    def put(
        self, name: str, rows: DataFrame, partition: PartitionSpec | None = None
    ) -> DataFrame:
        """Create or replace the table `name` using the schema of `rows`, for results with no declared schema."""
        return self.replace(Table(name, rows.schema, partition=partition), rows)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append `rows` to the table, creating it if it doesn't exist."""
        if table.partition and table.partition.type == ID_RANGE:
            self.compact(table, MAX_RANGE_FOLDERS)
        return self._write(table, rows, self.folders(table), "grown_in")

    def append_missing(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append the rows whose key is not in the table, leaving existing rows unchanged."""
        return self.append(table, self.missing(table, rows))

    def missing(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table. Materialize `rows` first, as it is read more than once."""
        folders, range_filter = self._search_for(table, rows, table.key)
        existing_df = self._read_folders(table.schema, folders).filter(range_filter)
        return filter_new_keys(rows, existing_df, table.key) if folders else rows

    def matching(self, table: Table, keys: DataFrame) -> DataFrame:
        """Semi-join the table with `keys` on all its columns, pruning partitions if those determine the partition."""
        folders, range_filter = self._search_for(table, keys, keys.columns)
        return (
            self._read_folders(table.schema, folders)
            .filter(range_filter)
            .join(keys, keys.columns, "left_semi")
        )

    def update(
        self,
        table: Table,
        transform: Transform,
        where: Column,
        transform_shuffles: bool = False,
    ) -> DataFrame:
        """Rewrite the directories that contain a row matching `where` by applying `transform` to their rows.

        `transform` must not add or remove rows, or move them between partitions. The layout is preserved: rows from
        unpartitioned directories, such as attached data, are written to one unpartitioned directory. Unless
        `transform_shuffles` is set, rows therefore stay in their task, which writes no more files than it read.
        """
        folders = self._folders_holding(
            table, self.folders(table), lambda df: df.filter(where)
        )
        new_folders = []
        for is_partitioned in sorted(set(map(_is_partition_dir, folders))):
            folder_group = [
                folder
                for folder in folders
                if _is_partition_dir(folder) == is_partitioned
            ]
            rows = self._read_folders(table.schema, folder_group)
            updated_df = transform(
                rows
                if is_partitioned
                else repartition_if_small(rows, F.xxhash64(*table.key))
            )
            new_folders += self._write_folders(
                table,
                updated_df,
                table.partition if is_partitioned else None,
                regroup=transform_shuffles,
            )
        if not folders:
            return transform(self._read_folders(table.schema, []))
        self._set_folders(table, self._folders_besides(table, folders) + new_folders)
        return self._read_folders(updated_df.schema, new_folders)

    def merge(
        self,
        table: Table,
        changes_df: DataFrame,
        transform: Transform,
        on: Sequence[str] = (),
        adds_rows: bool = True,
    ) -> DataFrame:
        """Rewrite with `transform` the directories containing a row that matches `changes_df` by `on` or table key."""
        join_key = list(on or table.key)
        candidate_folders, range_filter = self._search_for(table, changes_df, join_key)
        folders = self._folders_holding(
            table,
            candidate_folders,
            lambda df: df.filter(range_filter).join(changes_df, join_key, "left_semi"),
        )
        merged_df = transform(self._read_folders(table.schema, folders))
        return self._write(
            table,
            merged_df,
            self._folders_besides(table, folders),
            *(["grown_in"] if adds_rows else []),
        )

    def compact(self, table: Table, max_folders: int = 1) -> None:
        """Compact each partition, or the unpartitioned data, that spans more than `max_folders` directories."""
        folders_by_partition = defaultdict(list)
        for folder in self.folders(table):
            folders_by_partition[
                basename(folder) if _is_partition_dir(folder) else None
            ].append(folder)
        if to_compact := [
            folder
            for folders in folders_by_partition.values()
            if len(folders) > max_folders
            for folder in folders
        ]:
            self._write(
                table,
                self._read_folders(table.schema, to_compact),
                self._folders_besides(table, to_compact),
            )

    def _partition(self, table: Table) -> PartitionSpec | None:
        is_partitioned = table.partition and (
            self._store.partitioned or table.partition.type == ID_RANGE
        )
        return table.partition if is_partitioned else None

    def _set_folders(
        self, table: Table, folders: list[str], *version_fields: str
    ) -> None:
        """Update table metadata, setting each of `version_fields` (`grown_in`, `replaced_in`) to this version."""
        history = {
            "grown_in": self.grown_in(table),
            "replaced_in": self.replaced_in(table) or self.version,
        }
        layout = {
            "schema": table.schema.jsonValue(),
            "partition": table.partition,
            "folders": folders,
        }
        self.tables[table.name] = (
            layout | history | dict.fromkeys(version_fields, self.version)
        )

    def _folders_besides(self, table: Table, folders: list[str]) -> list[str]:
        return sorted(set(self.folders(table)) - set(folders))

    def _search_for(
        self, table: Table, rows: DataFrame, key: Sequence[str]
    ) -> tuple[list[str], Column]:
        """Return the directories that may contain the keys of `rows`, and a predicate that every match satisfies.

        If the key determines the partition, other partitions are pruned. For id ranges, the predicate bounds the ids in
        each range so the reader can skip the other pages of its sorted files. Collects one row per partition.
        """
        partition = self._partition(table)
        if not (partition and partition.column in key and self.folders(table)):
            return self.folders(table), F.lit(True)
        key_col = F.col(partition.column).cast("string")
        partition_value = partition.value.cast("string").alias("value")
        bounds = (
            rows.groupBy(partition_value)
            .agg(F.min(key_col).alias("low"), F.max(key_col).alias("high"))
            .dropna()
            .collect()
        )
        folders = self._folders_of(table, (row.value for row in bounds))
        return folders, (
            _build_range_filter(key_col, [row[1:] for row in bounds])
            if partition.type == ID_RANGE
            else F.lit(True)
        )

    def _folders_holding(
        self, table: Table, folders: list[str], filter_rows: Transform
    ) -> list[str]:
        """Return the `folders` that contain a row selected by `filter_rows`. Collects one file path per directory."""
        if not folders:
            return []
        df = self._read_folders(table.schema, folders).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        directory = F.replace("_file", F.substring_index("_file", "/", -1))
        matched_files = (
            filter_rows(df)
            .select("_file")
            .distinct()
            .groupBy(directory)
            .agg(F.first("_file").alias("file"))
            .collect()
        )
        candidate_folders = set(folders)
        return sorted(
            {
                _find_parent_dir(unquote(row.file), candidate_folders)
                for row in matched_files
            }
        )

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        retained_folders: list[str],
        *version_fields: str,
    ) -> DataFrame:
        new_folders = self._write_folders(
            table, rows, self._partition(table), regroup=True
        )
        self._set_folders(table, retained_folders + new_folders, *version_fields)
        return self._read_folders(rows.schema, new_folders)

    def _write_folders(
        self,
        table: Table,
        rows: DataFrame,
        partition: PartitionSpec | None,
        regroup: bool,
    ) -> list[str]:
        table.check(
            StructType([field for field in rows.schema if field.name in table.columns])
        )
        output_dir = f"{self._store.root}/{table.name}/{self.version:010d}-{uuid.uuid4().hex[:8]}"
        if not partition:
            rows.write.parquet(output_dir)
            return [output_dir]
        rows = rows.withColumn(partition.name, partition.value)
        # Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
        rows = rows.hint("rebalance", partition.name) if regroup else rows
        if partition.type == ID_RANGE:
            rows = rows.sortWithinPartitions(partition.name, partition.column)
        rows.write.partitionBy(partition.name).parquet(output_dir)
        return self._store.files.glob(f"{output_dir}/{partition.name}=*")


class Store:
    """Versioned tables under `root`, which is created on the first write.

    With `partitioned`, time-partitioned tables get one directory per day or year. This helps when later
    jobs read or update only some dates; a store that is written once and read in full doesn't need it.
    The layout never depends on data volume.
    """

    def __init__(self, spark: SparkSession, root: str, partitioned: bool = True):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualify(root)
        self.partitioned = partitioned
        version_files = self.files.glob(f"{self.root}/_versions/*.json")
        self._latest = (
            int(basename(version_files[-1]).removesuffix(".json"))
            if version_files
            else 0
        )

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Self:
        """Open the store at `root`, raising if there is none so that a mistyped path isn't read as an empty store."""
        store = cls(spark, root)
        if not store._latest:
            raise FileNotFoundError(f"there is no store at {store.root}")
        return store

    @classmethod
    def temporary(
        cls, source: TableFolder, *tables: Table, partitioned: bool = False
    ) -> Self:
        """Create an application-scoped store with `tables` attached from `source`, which is never modified."""
        store = cls(source.spark, Scratch(source.spark).path("store"), partitioned)
        if tables:
            with store.transaction() as txn:
                for table in tables:
                    txn.attach(table, source.path(table))
        return store

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, or the latest by default. Version 0 is the empty store."""
        while self.files.exists(self._version_file(self._latest + 1)):
            self._latest += 1
        version = self._latest if version is None else version
        if version == 0:
            return Snapshot(self.spark, 0, {}, {})
        manifest = json.loads(self.files.read(self._version_file(version)))
        return Snapshot(
            self.spark,
            version,
            _rebase_paths(manifest["tables"], ".", self.root),
            manifest["progress"],
        )

    def read(
        self, table: Table | str, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the latest version of a table, given its definition or name."""
        latest = self.snapshot()
        return latest.read(
            latest.table(table) if isinstance(table, str) else table, partitions
        )

    def stored_schema(self, table: Table) -> StructType:
        return self.snapshot().stored_schema(table)

    def publish(
        self, name: str, rows: DataFrame, partition: PartitionSpec | None = None
    ) -> DataFrame:
        """Create or replace the table `name` in its own transaction and return the written rows."""
        with self.transaction() as txn:
            return txn.put(name, rows, partition)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits atomically when the block exits. Nothing is committed if it raises."""
        # Spark settings are session-wide, so apply them once here rather than from the transaction's threads.
        settings = _SMALL_FILES_CONF if self.partitioned else {}
        with Scratch(self.spark) as scratch, bulk_file_listing(self.spark), preferring(
            self.spark, settings
        ):
            txn = Transaction(self, self.snapshot(), scratch)
            yield txn
            temp_path = f"{self.root}/_versions/{uuid.uuid4().hex}.draft"
            manifest = {
                "tables": _rebase_paths(txn.tables, self.root, "."),
                "progress": txn.progress,
            }
            self.files.write(temp_path, json.dumps(manifest).encode())
            self.files.rename(temp_path, self._version_file(txn.version))
        log.info("published version %d of %s", txn.version, self.root)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List the data directories that the latest `keep_versions` versions don't reference and that can be deleted.

        Call this only while no job is writing, and retain the versions that readers or incremental jobs still need.
        """
        latest_version = self.snapshot().version
        retained_snapshots = (
            self.snapshot(version)
            for version in range(
                max(latest_version - keep_versions, 0) + 1, latest_version + 1
            )
        )
        referenced = {
            folder
            for snapshot in retained_snapshots
            for table in snapshot.tables.values()
            for folder in table["folders"]
        }
        partitioned_write_dirs = set(map(dirname, referenced))
        unreferenced = []
        for write_dir in self.files.glob(f"{self.root}/[!_]*/{'[0-9]' * 10}-*"):
            folders = (
                self.files.glob(f"{write_dir}/*=*")
                if write_dir in partitioned_write_dirs
                else [write_dir]
            )
            unreferenced += [folder for folder in folders if folder not in referenced]
        return unreferenced

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"


def _rebase_paths(
    tables: dict[str, dict], old_root: str, new_root: str
) -> dict[str, dict]:
    """Rebase paths under `old_root` onto `new_root`. Manifests use relative paths so a store can be moved or copied."""

    def rebase(folder: str) -> str:
        return (
            new_root + folder.removeprefix(old_root)
            if folder.startswith(f"{old_root}/")
            else folder
        )

    return {
        name: {**table, "folders": list(map(rebase, table["folders"]))}
        for name, table in tables.items()
    }


def _build_range_filter(column: Column, intervals: list[tuple[str, str]]) -> Column:
    """Build a predicate covering all the closed `intervals`, merging adjacent ones if there are too many."""
    sorted_intervals = sorted(intervals)
    chunk_size = math.ceil(len(intervals) / _MAX_ID_INTERVALS) or 1
    chunks = (
        sorted_intervals[start : start + chunk_size]
        for start in range(0, len(sorted_intervals), chunk_size)
    )
    return reduce(
        or_,
        (
            column.between(chunk[0][0], max(high for _, high in chunk))
            for chunk in chunks
        ),
        F.lit(False),
    )


def _is_partition_dir(folder: str) -> bool:
    """Return whether the path is a Hive-style partition directory (`name=value`)."""
    return "=" in basename(folder)


def _find_parent_dir(file_path: str, folders: set[str]) -> str:
    path = file_path
    while path not in folders:
        if path == dirname(path):
            raise LookupError(f"{file_path} lies in none of its table's folders")
        path = dirname(path)
    return path
