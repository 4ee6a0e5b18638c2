"""Parquet tables with atomic commits.

Spark writes each batch to its own folder, and data is never overwritten. A versioned JSON manifest
lists the folders that make up each table, along with each job's progress markers. Publishing the
next manifest is the only step visible to readers, so a job that fails before committing has no
effect on them and can safely be rerun::

    <store>/<table>/batch=<id>/[<partition column>=<value>/]*.parquet
    <store>/_manifests/<version>.json

Rows are soft-deleted (withdrawn) by appending their keys to a tombstone table, which masks them in
all earlier batches until those are rewritten. Batch ids sort in write order.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard import schemas
from tripyard.scaling.lookup import Lookup
from tripyard.sources.filesystem import FileSystem, FolderSize, escape_glob
from tripyard.sources.parquet import write_parquet

PARTS_PER_LEVEL = 12

# Spark's default open cost of 4 MB overweights small files when planning a scan, which packs the
# large files into a few skewed tasks.
_OPEN_COST_BYTES = 256 << 10


class ConcurrentChangeError(RuntimeError):
    """Another writer committed first. Nothing from this transaction is visible; retry the job."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its schema, partition column and sort order within files.

    ``withdrawn_by`` lists the single-column or composite keys by which rows can be soft-deleted.
    ``has_uneven_files`` indicates skewed file sizes: a few large files among many small ones.
    """

    name: str
    schema: StructType
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    withdrawn_by: tuple[tuple[str, ...], ...] = ()
    has_uneven_files: bool = False

    @cached_property
    def withdrawals(self) -> dict[tuple[str, ...], "Table"]:
        """The tombstone table for each key in ``withdrawn_by``."""
        return {
            key: Table(
                f"{self.name}_withdrawn_{key[0]}",
                StructType([self.schema[c] for c in key]),
            )
            for key in self.withdrawn_by
        }


class Part(NamedTuple):
    """One data folder of a table.

    ``newest`` is an upper bound on the load time of its rows, in epoch microseconds. ``level`` is
    the number of times its rows have been compacted.
    """

    folder: str
    newest: int | None = None
    level: int = 0

    @property
    def partition(self) -> str:
        """The value of the table's partition column in this folder."""
        return self.folder.rpartition("=")[2]


class Snapshot:
    """A view of a store's tables at one manifest version, isolated from later commits."""

    def __init__(self, spark: SparkSession, path: str, version: int, manifest: Mapping):
        self.spark = spark
        self.path = path
        self.version = version
        self.marks: dict[str, int] = dict(manifest["marks"])
        self._parts = {
            name: [Part(**part) for part in parts]
            for name, parts in manifest["tables"].items()
        }

    def manifest(self) -> dict:
        """Return this snapshot as a JSON-serializable manifest."""
        tables = {
            name: [part._asdict() for part in parts]
            for name, parts in self._parts.items()
        }
        return {
            "marks": dict(self.marks),
            "tables": {k: v for k, v in tables.items() if v},
        }

    def parts(self, table: Table) -> list[Part]:
        """Return the parts of ``table``, oldest first."""
        return list(self._parts.get(table.name, ()))

    def read(self, table: Table, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read ``table``, or only the given parts, with its declared schema."""
        return self.read_with_origin(table, parts).drop("_batch", "_folder", "_file")

    def read_with_origin(
        self, table: Table, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but add the lineage columns ``_batch``, ``_folder`` and ``_file``."""
        parts = self.parts(table) if parts is None else parts
        df = self._scan(table, parts)
        for tombstones, join_condition in self._withdrawals(table, parts):
            df = df.join(tombstones, join_condition, "left_anti")
        return df

    def size_of(self, table: Table, part: Part) -> FolderSize:
        """Return the file count and total bytes of a part."""
        folder = f"{self.path}/{table.name}/{part.folder}"
        return FileSystem(self.spark, folder).folder_size(folder)

    def _withdrawals(
        self, table: Table, parts: Sequence[Part]
    ) -> Iterator[tuple[DataFrame, Column]]:
        """Yield, per key, the tombstones newer than the oldest part and their join condition."""
        oldest_folder = min((part.folder for part in parts), default=None)
        for key, tombstone_table in table.withdrawals.items() if parts else ():
            if newer_parts := [
                p for p in self.parts(tombstone_table) if p.folder > oldest_folder
            ]:
                aliases = [f"_withdrawn_{column}" for column in (*key, "batch")]
                keys = (
                    self._scan(tombstone_table, newer_parts)
                    .select(*key, "_batch")
                    .toDF(*aliases)
                )
                key_condition = " AND ".join(
                    f"{column} = _withdrawn_{column}" for column in key
                )
                keys = (
                    F.broadcast(keys) if Lookup(keys, aliases).can_broadcast() else keys
                )
                yield keys, F.expr(f"{key_condition} AND _batch < _withdrawn_batch")

    def _scan(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        root = f"{self.path}/{table.name}"
        read_schema = schemas.schema(table.schema, batch=schemas.STRING)
        scan_session = (
            _get_size_balanced_session(self.spark)
            if parts and table.has_uneven_files
            else self.spark
        )
        if parts:
            paths = [escape_glob(f"{root}/{part.folder}") for part in parts]
            df = (
                scan_session.read.schema(read_schema)
                .option("basePath", root)
                .parquet(*paths)
            )
        else:
            df = self.spark.range(0).select(F.lit(None).cast(read_schema).alias("row"))
            df = df.select("row.*").limit(0)
        folder_expr = "'batch=' || batch"
        file_expr = "_metadata.file_name" if parts else "''"
        if table.partition_by:
            folder_expr += (
                f" || '/{table.partition_by}=' || string({table.partition_by})"
            )
        lineage_exprs = (
            "batch AS _batch",
            f"{folder_expr} AS _folder",
            f"{file_expr} AS _file",
        )
        df = df.selectExpr(*table.schema.names, *lineage_exprs)
        # Union with an empty DataFrame to bind the scan to this snapshot's session.
        return df if scan_session is self.spark else self._scan(table, []).union(df)


def _get_size_balanced_session(spark: SparkSession) -> SparkSession:
    """Return a session that assigns files to tasks mainly by size, cloning ``spark`` if needed."""
    if (
        spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
        <= _OPEN_COST_BYTES
    ):
        return spark
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    scan_session.conf.set("spark.sql.files.openCostInBytes", _OPEN_COST_BYTES)
    return scan_session


class Transaction(Snapshot):
    """A mutable snapshot that reads its own writes, which are invisible to others until commit.

    Writes run concurrently in the background. Reading a table waits for its pending writes.
    """

    def __init__(self, base: Snapshot, write_pool: Executor):
        super().__init__(base.spark, base.path, base.version, base.manifest())
        self._writers = write_pool
        self._writes: dict[Table, list[Future[list[Part]]]] = {}
        self._batch_numbers = count()

    def manifest(self) -> dict:
        for table in list(self._writes):
            self.parts(table)
        return super().manifest()

    def parts(self, table: Table) -> list[Part]:
        for future in self._writes.get(table, ()):
            self._parts[table.name] = super().parts(table) + future.result()
        self._writes.pop(table, None)
        return super().parts(table)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        max_loaded_at: int | None = None,
        level: int = 0,
    ) -> Future[list[Part]]:
        """Write ``rows`` asynchronously as a new batch and return a future of its parts."""
        batch_prefix = f"v{self.version + 1:010d}.{next(self._batch_numbers):04d}"
        batch = f"batch={batch_prefix}-{uuid.uuid4().hex[:12]}"

        @inheritable_thread_target(self.spark)
        def write_batch() -> list[Part]:
            return [
                Part(folder, max_loaded_at, level)
                for folder in self._write(table, batch, rows)
            ]

        future = self._writers.submit(write_batch)
        self._writes.setdefault(table, []).append(future)
        return future

    def drop(self, table: Table, parts: Sequence[Part]) -> None:
        """Remove ``parts`` from ``table``, retaining their files for readers of older snapshots."""
        dropped = set(parts)
        self._parts[table.name] = [
            part for part in super().parts(table) if part not in dropped
        ]

    def replace(
        self, table: Table, parts: Sequence[Part], rows: DataFrame, level: int = 0
    ) -> None:
        """Replace ``parts`` with a new batch containing ``rows``."""
        max_loaded_at = max(
            (p.newest for p in parts if p.newest is not None), default=None
        )
        self.drop(table, parts)
        self.append(table, rows, max_loaded_at, level)

    def consolidate(
        self, table: Table, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact the small parts that frequent appends leave in an unpartitioned table.

        Only parts at the same level are merged, so write amplification is logarithmic.
        """
        if any(
            len(self.parts(t)) >= PARTS_PER_LEVEL for t in table.withdrawals.values()
        ):
            self.purge(table)
        for level in count():
            level_parts = [part for part in self.parts(table) if part.level == level]
            if len(level_parts) < PARTS_PER_LEVEL:
                return
            self.replace(
                table, level_parts, merge(self.read(table, level_parts)), level + 1
            )

    def withdraw(self, table: Table, keys: DataFrame) -> None:
        """Soft-delete the existing rows that match ``keys``, without reading or rewriting them."""
        self.append(table.withdrawals[tuple(keys.columns)], keys)

    def purge(self, table: Table) -> None:
        """Rewrite the parts with soft-deleted rows, so readers no longer have to filter them."""
        if parts := self.parts_with_withdrawn(table):
            self.replace(table, parts, self.read(table, parts))
        self.forget_withdrawals(table)

    def forget_withdrawals(self, table: Table) -> None:
        """Drop the tombstones of ``table``. All rows they mask must already have been removed."""
        for tombstone_table in table.withdrawals.values():
            self.drop(tombstone_table, self.parts(tombstone_table))

    def parts_with_withdrawn(self, table: Table) -> list[Part]:
        """Return the parts of ``table`` with soft-deleted rows. Only key columns are read."""
        parts, folders = self.parts(table), set()
        for tombstones, join_condition in self._withdrawals(table, parts):
            folders |= _collect_folders(
                self._scan(table, parts).join(tombstones, join_condition, "left_semi")
            )
        return [part for part in parts if part.folder in folders]

    def parts_with(self, table: Table, keys: Lookup) -> list[Part]:
        """Return the parts of ``table`` with rows matching ``keys``. Only key columns are read."""
        parts = self.parts(table)
        folders = (
            _collect_folders(keys.matches_in(self._scan(table, parts))) if parts else ()
        )
        return [part for part in parts if part.folder in folders]

    def delete(
        self, table: Table, keys: Lookup, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        """Delete and return the rows that match ``keys``, rewriting only the affected parts.

        If ``parts`` is omitted, the table is scanned to find them.
        """
        parts = self.parts_with(table, keys) if parts is None else parts
        df = self.read(table, parts)
        if not parts:
            return df
        self.replace(table, parts, keys.join(df, "left_anti"))
        return keys.join(df, "left_semi")

    def _write(self, table: Table, batch: str, rows: DataFrame) -> list[str]:
        path = f"{self.path}/{table.name}/{batch}"
        rows = rows.to(table.schema)
        if table.sort_by:
            rows = rows.sortWithinPartitions(
                *filter(None, (table.partition_by, *table.sort_by))
            )
        write_parquet(rows, path, table.partition_by)
        if not table.partition_by:
            return [batch]
        names = FileSystem(self.spark, path).names_in(path)
        return [
            f"{batch}/{name}"
            for name in names
            if name.startswith(f"{table.partition_by}=")
        ]


def _collect_folders(rows: DataFrame) -> set[str]:
    return {row[0] for row in rows.select("_folder").distinct().collect()}


class Store:
    """A folder of tables that share a versioned manifest log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = FileSystem(spark, str(path))
        self.path = self._files.qualified(str(path))
        self._known_version = 0

    def version(self) -> int:
        """Return the latest version, which equals the number of commits so far.

        Versions are contiguous, so an exponential search finds it without a directory listing.
        """
        version, stride = self._known_version, 1
        while stride:
            if self._files.exists(self._manifest_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        self._known_version = version
        return version

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version."""
        version = self.version()
        return Snapshot(self.spark, self.path, version, self._read_manifest(version))

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` at the latest version."""
        return self.snapshot().read(table)

    @contextmanager
    def change(self, only_queues: bool = False) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an error.

        The commit fails if another transaction committed after this one began, unless that one set
        ``only_queues``: it only queued rows for a later job, which other writers need not see.
        """
        base = self.snapshot()
        with ThreadPoolExecutor() as write_pool:
            txn = Transaction(base, write_pool)
            yield txn
            manifest = txn.manifest()
        if manifest != base.manifest():
            self._publish_after(base, {**manifest, "only_queues": only_queues})

    def unused_folders(self) -> list[str]:
        """List the folders the latest manifest does not reference, for a retention job to delete.

        They were replaced, or belong to a transaction that never committed or is still in progress.
        """
        tables = self.snapshot().manifest()["tables"]
        used = {
            f"{self.path}/{name}/{part['folder']}"
            for name in tables
            for part in tables[name]
        }
        partly_used = {folder.rpartition("/")[0] for folder in used}
        unused = []
        for batch in self._files.matching(f"{escape_glob(self.path)}/*/batch=*"):
            if batch in partly_used:
                unused += set(self._files.matching(f"{escape_glob(batch)}/*=*")) - used
            elif batch not in used:
                unused.append(batch)
        return sorted(unused)

    def _publish_after(self, base: Snapshot, manifest: dict) -> None:
        """Commit as the next available version, merging in any parts queued since ``base``."""
        previous_tables = base.manifest()["tables"]
        for version in count(base.version + 1):
            if self._publish(version, manifest):
                return
            concurrent_manifest = self._read_manifest(version)
            if not concurrent_manifest["only_queues"]:
                raise ConcurrentChangeError(
                    f"another writer made version {version} of {self.path}"
                )
            for name, parts in concurrent_manifest["tables"].items():
                if queued_parts := parts[len(previous_tables.get(name, ())) :]:
                    manifest["tables"].setdefault(name, []).extend(queued_parts)
            previous_tables = concurrent_manifest["tables"]

    def _publish(self, version: int, manifest: Mapping) -> bool:
        """Atomically publish ``manifest`` as ``version``. Return False if that version exists."""
        temp_path = f"{self.path}/_manifests/.draft-{uuid.uuid4().hex}"
        self._files.create_text(temp_path, json.dumps(manifest, indent=1))
        try:
            self._files.move(temp_path, self._manifest_path(version))
        except FileExistsError:
            return False
        return True

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:010d}.json"

    def _read_manifest(self, version: int) -> dict:
        if version == 0:
            return {"marks": {}, "tables": {}}
        return json.loads(self._files.read_text(self._manifest_path(version)))
