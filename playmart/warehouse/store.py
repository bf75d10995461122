"""Parquet tables with atomic multi-table transactions.

Rows are always written to new directories. A transaction becomes visible when a small manifest, listing the
directories of every table, is published under the next version number. Readers use the latest manifest,
so they never see a failed or in-progress load. Files are immutable.

Every write, regardless of size, creates one directory per partition ("section" in the API): a day or a hash
bucket of keys. Reading or replacing a partition therefore never touches the files of another.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playmart import filesystem
from playmart.operators.codes import rebalance
from playmart.operators.keyed import union_all, exclude_keys
from playmart.operators.marks import KeyBitmap
from playmart.schema import Table, to_ddl
from playmart.scratch import materialize, scratch_scope
from playmart.session import shuffle_partitions
from playmart.warehouse.constraints import (
    WriteStats,
    WriteValidator,
    conform_to_schema,
    verify_unique_key,
)
from playmart.warehouse.manifest import Manifest, Part, StoredTable

_PARTITION_COLUMN = "section"

# Maps a part's location to the directory created by its write and its partition subdirectory, if any.
_Folders = dict[str, tuple[filesystem.UniqueDirectory, str | None]]

# Directories written and committed by this process, per warehouse. Only these are eligible for cleanup.
owned_folders: dict[str, _Folders] = defaultdict(dict)


def empty_query(columns: Mapping[str, str]) -> str:
    """Return SQL for an empty relation with the given columns, which Spark prunes from any plan that uses it."""
    select_list = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return f"SELECT {select_list} WHERE false"


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/_versions/{version:012d}.json"


class Snapshot:
    """A view of all tables at one version, isolated from later commits."""

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    def stored(self, table: Table) -> StoredTable:
        """Return the table's manifest entry, or an empty entry if the table was never written."""
        return self.manifest.tables.get(table.name) or StoredTable.of(table)

    def parts(self, table: Table) -> list[Part]:
        return self.stored(table).parts

    def location(self, part: Part) -> str:
        return part.path if part.adopted else f"{self.root}/{part.path}"

    def section_of(self, table: Table) -> str | None:
        """Return the SQL partition expression (a date or bucket number), or None if the table is unpartitioned."""
        buckets = self.stored(table).buckets
        return (
            f"pmod(xxhash64({', '.join(table.key)}), {buckets})"
            if buckets
            else table.day
        )

    def in_sections(self, table: Table, partitions: Collection[str]) -> str:
        """Return a SQL predicate that matches the table's rows in the given partitions."""
        in_list = ", ".join(
            f"DATE '{partition}'" if table.day else partition
            for partition in sorted(partitions)
        )
        return f"{self.section_of(table)} IN ({in_list})" if partitions else "false"

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        *,
        lineage: bool = False,
    ) -> DataFrame:
        """Read a table, optionally limited to ``partitions``. Other partitions are pruned before file listing."""
        if partitions is None:
            return self._scan(table, self.parts(table), lineage)
        selected = {None, *partitions} if partitions else set()
        parts = [part for part in self.parts(table) if part.section in selected]
        df = self._scan(table, parts, lineage)
        return (
            df
            if all(part.section for part in parts)
            else df.filter(self.in_sections(table, partitions))
        )

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read a table, keeping the actual, unvalidated column types of its external files."""
        external_parts = [
            part for part in self.parts(table) if part.adopted and not part.section
        ]
        managed_parts = [
            part for part in self.parts(table) if part not in external_parts
        ]
        dfs = [
            self.spark.read.parquet(part.path).filter(
                f"NOT ({self.in_sections(table, part.dropped)})"
            )
            for part in external_parts
        ]
        return union_all(
            [*dfs, self._scan(table, managed_parts)]
            if managed_parts or not dfs
            else dfs
        )

    def split_against(
        self, other: "Snapshot", table: Table
    ) -> tuple[DataFrame, DataFrame]:
        """Split a table into rows from files shared with another snapshot and all remaining rows."""
        other_part_keys = {(part.path, *part.dropped) for part in other.parts(table)}
        shared_parts = [
            part
            for part in self.parts(table)
            if (part.path, *part.dropped) in other_part_keys
        ]
        remaining_parts = [
            part
            for part in self.parts(table)
            if (part.path, *part.dropped) not in other_part_keys
        ]
        return self._scan(table, shared_parts), self._scan(table, remaining_parts)

    def _scan(
        self, table: Table, parts: list[Part], lineage: bool = False
    ) -> DataFrame:
        columns = {**table.columns, **(table.lineage if lineage else {})}
        if not parts:
            return self.spark.sql(empty_query(columns))
        path_groups = defaultdict(list)
        for part in parts:
            path_groups[part.section is None, tuple(part.dropped)].append(
                self.location(part)
            )
        return union_all(
            self.spark.read.schema(to_ddl(columns))
            .parquet(*paths)
            .filter(f"NOT ({self.in_sections(table, dropped)})")
            .selectExpr(*columns)
            for (_, dropped), paths in path_groups.items()
        )


class Transaction(Snapshot):
    """Changes staged on the ``base`` snapshot, visible only to this transaction until ``commit``.

    Different tables may be written concurrently from different threads.
    """

    def __init__(self, warehouse: "Warehouse"):
        self._warehouse = warehouse
        self._folders: _Folders = {}
        self.tables_written: set[Table] = set()
        self.base = warehouse.snapshot()
        super().__init__(warehouse.spark, warehouse.root, deepcopy(self.base.manifest))

    def create(self, table: Table) -> StoredTable:
        """Create an empty table if it does not exist, and return its manifest entry."""
        return self.manifest.tables.setdefault(table.name, StoredTable.of(table))

    def drop(self, table_name: str) -> None:
        """Drop the table if it exists. Its files are retained for readers of older versions."""
        self.manifest.tables.pop(table_name, None)

    def adopt(self, table: Table, source: Snapshot) -> None:
        """Shallow-clone the table from ``source``. Its files are referenced, never copied or modified.

        Unpartitioned external files cannot be pruned, so every read scans them until they are compacted.
        """
        entry = self.manifest.tables[table.name] = deepcopy(source.stored(table))
        for part in entry.parts:
            part.path, part.adopted = source.location(part), True

    def append(
        self,
        table: Table,
        df: DataFrame,
        *,
        distinct_keys: bool = False,
        repetitive: Sequence[str] = (),
    ) -> WriteStats:
        """Append rows, validating the table's constraints within the batch only.

        The caller must ensure the keys are not already in the table. Set ``distinct_keys`` for freshly generated
        or grouped keys to skip the uniqueness check and its shuffle. For rows read directly from storage, list
        low-cardinality string columns in ``repetitive`` to reduce the size of the partitioning shuffle.
        """
        parts, stats = self._write(table, df, repetitive=repetitive)
        if parts and not distinct_keys:
            verify_unique_key(table, self._scan(table, parts))
        self.create(table).add(parts, stats.last_id)
        return stats

    def replace(
        self,
        table: Table,
        df: DataFrame,
        *,
        distinct_keys: bool = False,
        repetitive: Sequence[str] = (),
    ) -> WriteStats:
        """Overwrite the entire table with ``df``."""
        self.drop(table.name)
        return self.append(
            table, df, distinct_keys=distinct_keys, repetitive=repetitive
        )

    def upsert(
        self, table: Table, df: DataFrame, *, distinct_keys: bool = False
    ) -> WriteStats:
        """Upsert rows by key within each partition. Only the affected partitions are rewritten."""
        if not (partition_expr := self._filing(table)):
            raise ValueError(f"{table.name} has no sections; replace it instead")
        validator = WriteValidator(table)
        updates = materialize(
            validator.watch(conform_to_schema(table, df), expr(partition_expr)),
            "changes",
        )
        update_stats = validator.verdict()
        if update_stats.rows:
            if not distinct_keys:
                verify_unique_key(table, updates)
            existing = self.read(table, update_stats.sections, lineage=True)
            if (
                self._is_numbered_by_day(table)
                and (update_keys := KeyBitmap(updates, table.key)).fit_broadcast
            ):
                parts, write_stats = self._write(
                    table, updates, settled=update_keys.unmarked(existing)
                )
            else:
                parts, write_stats = self._write(
                    table,
                    exclude_keys(existing, updates, table.key).unionByName(updates),
                )
            self.drop_sections(table, update_stats.sections)
            self.create(table).add(parts, write_stats.last_id)
        return update_stats

    def rewrite(self, table: Table, parts: list[Part]) -> None:
        """Compact the given parts of a table into new, well-sized files."""
        entry = self.create(table)
        old_paths = {part.path for part in parts}
        new_parts, _ = self._write(
            table, self._scan(table, parts, lineage=True).hint("rebalance")
        )
        entry.parts = [
            part for part in entry.parts if part.path not in old_paths
        ] + new_parts

    def drop_sections(self, table: Table, partitions: Collection[str]) -> None:
        """Drop the given partitions without rewriting any others."""
        entry = self.create(table)
        to_drop = set(partitions)
        for part in entry.parts:
            if part.section is None:
                part.dropped = sorted(to_drop.union(part.dropped))
        entry.parts = [
            part
            for part in entry.parts
            if part.section not in to_drop and len(part.dropped) != entry.buckets
        ]

    def last_id(self, table: Table) -> int:
        """Return the high-water mark of the table's key, or 0. Adopted data is scanned once to compute it."""
        entry = self.create(table)
        if entry.last_id is None and entry.parts:
            entry.last_id = self.read(table).agg(F.max(table.key[0])).first()[0]
        return entry.last_id or 0

    def commit(self) -> None:
        """Publish all changes. Raises ``WriteConflict`` if a concurrent writer changed the same tables."""
        while True:
            proposed = self._warehouse.snapshot().manifest.successor(
                self.base.manifest, self.manifest
            )
            try:
                filesystem.write_text_atomic(
                    self.spark,
                    _manifest_path(self.root, proposed.version),
                    proposed.to_json(),
                )
            except FileExistsError:
                continue
            self.manifest = proposed
            owned_folders[self.root].update(self._folders)
            return

    def _filing(self, table: Table) -> str | None:
        """Return the partition expression for a write, initializing the table's bucket count if needed."""
        entry = self.create(table)
        if table.bucketed and not entry.buckets:
            entry.buckets = self._warehouse.buckets or shuffle_partitions(self.spark)
        return self.section_of(table)

    def _is_numbered_by_day(self, table: Table) -> bool:
        """Return whether the last key column is a bigint and every part is a single date partition."""
        is_date_partitioned = table.day is not None and all(
            part.section for part in self.parts(table)
        )
        return is_date_partitioned and table.columns[table.key[-1]] == "bigint"

    def _write(
        self,
        table: Table,
        df: DataFrame,
        settled: DataFrame | None = None,
        repetitive: Sequence[str] = (),
    ) -> tuple[list[Part], WriteStats]:
        """Write ``df`` to a new directory with one subdirectory per partition. Large partitions span many files.

        ``settled`` holds existing rows to include in the write. They are read directly from their partition
        directories, so they skip the shuffle.
        """
        output_dir = filesystem.UniqueDirectory(
            self.spark, f"{self.root}/{table.name}", "rows"
        )
        df = conform_to_schema(table, df)
        validator = WriteValidator(table)
        self.tables_written.add(table)
        if partition_expr := self._filing(table):
            output_df = rebalance(
                df.withColumn(_PARTITION_COLUMN, expr(partition_expr)),
                _PARTITION_COLUMN,
                repetitive,
            )
            if settled is not None:
                output_df = output_df.unionByName(
                    settled.withColumn(_PARTITION_COLUMN, expr(partition_expr))
                )
            validator.watch(output_df, col(_PARTITION_COLUMN)).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(output_dir.path)
        else:
            validator.watch(df).write.parquet(output_dir.path)

        stats, parts = validator.verdict(), []
        subdirs = {
            partition: f"{_PARTITION_COLUMN}={partition}"
            for partition in stats.sections
        } or {None: None}
        for partition, subdir in subdirs.items():
            location = f"{output_dir.path}/{subdir}" if subdir else output_dir.path
            self._folders[location] = output_dir, subdir
            parts.append(Part(location.removeprefix(f"{self.root}/"), partition))
        return parts if stats.rows else [], stats


class Warehouse:
    """The tables under one root path. Concurrent writers are supported as long as they change different tables.

    A new bucketed table gets ``buckets`` hash buckets, defaulting to the session's shuffle partition count.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.buckets = buckets

    def version(self) -> int:
        """Return the latest version, or 0. Versions are contiguous, so an exponential search finds it."""
        latest, step = 0, 1
        while step:
            if filesystem.exists(self.spark, _manifest_path(self.root, latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot as of ``version``, defaulting to the latest."""
        version = self.version() if version is None else version
        if version == 0:
            return Snapshot(self.spark, self.root, Manifest())
        manifest_json = filesystem.read_text(
            self.spark, _manifest_path(self.root, version)
        )
        return Snapshot(self.spark, self.root, Manifest.from_json(manifest_json))

    def begin(self) -> Transaction:
        """Begin a transaction for the caller to commit or discard. No explicit rollback is needed."""
        return Transaction(self)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction, commit it unless the block raises, and clean up its scratch tables."""
        with scratch_scope():
            txn = self.begin()
            yield txn
            txn.commit()
