"""Lake tables: plain Parquet directories that any tool can read by path, with atomic, crash-safe writes.

Each write goes to a staging directory next to the table. It is committed once a small metadata file records the
renames that move the new files into place and archive the files they replace. If the job fails partway through these
renames, they are completed the next time the table is opened through this module::

    gold/ventas_mensuales/part=2026-05/...
    gold/ventas_mensuales/part=2026-06/...
    gold/_ventas_mensuales/marker.json                          the schema and the last commit's renames
    gold/_ventas_mensuales/00000002-replaced/part=2026-06/...   the June partition before the second commit

A table supports one writer at a time, and a DataFrame must be consumed before its source files are replaced. Files
from earlier runs are never deleted; ``unused_folders`` lists the directories that are safe to delete.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartage.operators.frames import empty_frame
from cartage.operators.joins import null_safe_join
from cartage.runtime import new_scratch_path
from cartage.sources.storage import Storage

# Compact after this many appends, so that a stream does not accumulate small files from every micro-batch.
APPENDS_PER_MERGE = 100
# The single logical partition of an unpartitioned table.
DEFAULT_PARTITION = "all"

_PARTITION_COLUMN = "part"
# An empty partitioned table keeps one file here, so that other tools can infer its schema.
_EMPTY_PARTITION_DIR = f"{_PARTITION_COLUMN}=none"
# The number of commits this run has made to each table it created, keyed by table path.
_own_writes: dict[str, int] = {}


@dataclass(frozen=True)
class _TableMetadata:
    """Table metadata stored in ``marker.json``. ``schema`` is None if the table does not exist."""

    schema: dict | None = None
    is_partitioned: bool = False
    writes: int = 0
    last_batch: int = -1
    # The files of each append since the last compaction, and the last commit's renames, relative to the table's parent.
    appended: list[list[str]] = field(default_factory=list)
    moves: list[list[str]] = field(default_factory=list)


class Table:
    """A Parquet table with atomic writes.

    ``partition`` is a string expression over the table's columns, such as a month. Writers that provide it can
    overwrite individual partitions; readers do not need it. With ``gather``, rows are rebalanced by partition before
    writing to avoid small files. Writes that already produce large files can disable it to skip the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        gather: bool = True,
    ):
        self.spark = spark
        self.path = path
        self._parent, _, self._name = path.rpartition("/")
        self._side = f"{self._parent}/_{self._name}"
        self._partition = partition
        self._gather = gather
        self._storage = Storage(spark)

    def exists(self) -> bool:
        """Return whether the table has a committed schema. An empty table counts as existing."""
        return self._marker().schema is not None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table's current rows, optionally limited to the given partitions."""
        metadata = self._marker()
        if metadata.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self._scan(metadata, self._places(metadata, partitions))

    def partitions(self, among: Collection[str] | None = None) -> set[str]:
        """Return the existing partition values. Pass ``among`` to check only those and avoid a full listing."""
        metadata = self._marker()
        if among is not None or not metadata.is_partitioned:
            return {
                value
                for value in ([DEFAULT_PARTITION] if among is None else among)
                if self._places(metadata, [value])
            }
        return {
            name.partition("=")[2]
            for name in self._data_in(self.path)
            if name != _EMPTY_PARTITION_DIR
        }

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        if self._partition is None:
            return [DEFAULT_PARTITION]
        return [value for (value,) in rows.select(self._partition).distinct().collect()]

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return self._marker().last_batch

    def unused_folders(self) -> list[str]:
        """List the directories of replaced files and aborted writes, which are safe to delete."""
        committed_version = f"{self._marker().writes:08d}"
        return [
            f"{self._side}/{name}"
            for name in sorted(self._storage.names(self._side))
            if "0" <= name[:8] <= committed_version
        ]

    def purge(self) -> list[str]:
        """Delete the unused directories if the current run made every commit to the table. Return any that remain."""
        if _own_writes.get(self.path) == self._marker().writes:
            for folder in self.unused_folders():
                self._storage.discard(folder)
        return self.unused_folders()

    def create(self, schema: StructType) -> Self:
        """Create an empty table if it does not exist."""
        metadata = self._begin()
        if metadata.schema is None:
            self._commit(
                metadata,
                _TableMetadata(schema.jsonValue(), self._partition is not None),
                self._places(metadata),
            )
        return self

    def withdraw(self) -> None:
        """Drop the table, archiving its files instead of deleting them."""
        metadata = self._marker()
        if metadata.schema is not None:
            self._commit(metadata, _TableMetadata(), self._places(metadata))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``rows`` and return the stored result."""
        metadata = self._begin()
        self._publish(rows, metadata, self._places(metadata))
        return self.read()

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows``. With a ``batch_id`` the write is idempotent, so a replayed micro-batch is added only once."""
        metadata = self._publish(rows, self._begin(), [], batch_id, is_append=True)
        if len(metadata.appended) >= APPENDS_PER_MERGE:
            files = [file for files in metadata.appended for file in files]
            self._publish(self._scan(metadata, files), metadata, files)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], batch_id: int | None = None
    ) -> None:
        """Overwrite the given partitions with ``rows``, dropping any of them that receive no rows."""
        metadata = self._begin()
        self._publish(rows, metadata, self._places(metadata, partitions), batch_id)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by key, rewriting only the affected partitions. The keys must determine the partition."""
        affected_partitions = self.partitions_of(updates_df)
        unchanged_df = null_safe_join(
            self.read(affected_partitions), updates_df.select(*keys), keys, "left_anti"
        )
        self.replace_partitions(
            updates_df.unionByName(unchanged_df), affected_partitions
        )

    def _publish(
        self,
        rows: DataFrame,
        old_metadata: _TableMetadata,
        replaced_paths: list[str],
        batch_id: int | None = None,
        is_append: bool = False,
    ) -> _TableMetadata:
        """Stage and commit ``rows`` in place of the given files or partitions. An empty path means the whole table."""
        if batch_id is not None and batch_id < old_metadata.last_batch:
            raise RuntimeError(
                f"{self.path} has later batches than {batch_id}; its stream has lost its progress."
            )
        if batch_id == old_metadata.last_batch:
            # A stateful query saves its state only when the batch is evaluated, so a replayed batch must still run.
            rows.write.format("noop").mode("append").save()
            return old_metadata
        is_incremental = "" not in replaced_paths and self._storage.exists(self.path)
        if is_incremental:
            self._check_fit(rows, old_metadata)

        staging_name = f"{old_metadata.writes + 1:08d}-new-{uuid.uuid4().hex}"
        added_paths = self._write(
            rows,
            f"{self._side}/{staging_name}",
            replaced_paths,
            is_incremental,
            is_append,
        )
        replaced_set = set(replaced_paths)
        retained_appends = [
            [file for file in files if replaced_set.isdisjoint(_path_and_parents(file))]
            for files in old_metadata.appended
        ]
        appended = [
            files
            for files in [*retained_appends, added_paths if is_append else []]
            if files
        ]
        last_batch = old_metadata.last_batch if batch_id is None else batch_id
        new_metadata = _TableMetadata(
            rows.schema.jsonValue(),
            self._partition is not None,
            last_batch=last_batch,
            appended=appended,
        )
        new_metadata = self._commit(
            old_metadata,
            new_metadata,
            replaced_paths,
            [(f"{staging_name}{rel_path}", rel_path) for rel_path in added_paths],
        )
        self._storage.discard(f"{self._side}/{staging_name}")
        return new_metadata

    def _check_fit(self, rows: DataFrame, metadata: _TableMetadata) -> None:
        if metadata.schema is None or metadata.is_partitioned != (
            self._partition is not None
        ):
            raise ValueError(
                f"{self.path} was stored with other partitions, and can only be replaced as a whole."
            )
        if not _column_types(StructType.fromJson(metadata.schema)) <= _column_types(
            rows.schema
        ):
            raise ValueError(
                f"New rows for {self.path} may add columns, but must have all that it has."
            )

    def _write(
        self,
        rows: DataFrame,
        staging_dir: str,
        replaced_paths: list[str],
        is_incremental: bool,
        per_file: bool,
    ) -> list[str]:
        """Stage ``rows`` and return the relative paths to move.

        A directory is moved as a whole unless ``per_file`` is set or its target retains existing files.
        """
        if self._partition is None:
            rows.write.parquet(staging_dir)
            folders = [""]
        else:
            output_df = rows.withColumn(_PARTITION_COLUMN, self._partition)
            # Unlike repartitioning, rebalancing still splits a large partition across many tasks.
            (
                output_df.hint("rebalance", _PARTITION_COLUMN)
                if self._gather
                else output_df
            ).write.partitionBy(_PARTITION_COLUMN).parquet(staging_dir)
            folders = [f"/{name}" for name in self._data_in(staging_dir)]
            if not (
                folders
                or per_file
                or is_incremental
                and (
                    not replaced_paths
                    or len(self._data_in(self.path)) > len(replaced_paths)
                )
            ):
                empty_frame(self.spark, rows.schema).write.parquet(
                    f"{staging_dir}/{_EMPTY_PARTITION_DIR}"
                )
                folders = [f"/{_EMPTY_PARTITION_DIR}"]
        if not (is_incremental or per_file):
            return [""]

        def get_paths_to_move(folder: str) -> list[str]:
            if (
                per_file
                or folder not in replaced_paths
                and self._storage.exists(f"{self.path}{folder}")
            ):
                return [
                    f"{folder}/{name}"
                    for name in self._data_in(f"{staging_dir}{folder}")
                ]
            return [folder]

        return [
            rel_path for folder in folders for rel_path in get_paths_to_move(folder)
        ]

    def _commit(
        self,
        old_metadata: _TableMetadata,
        new_metadata: _TableMetadata,
        replaced_paths: list[str],
        staged_moves: Sequence[tuple] = (),
    ) -> _TableMetadata:
        if self._marker() != old_metadata:
            raise RuntimeError(
                f"Another writer changed {self.path} meanwhile; run this job again."
            )
        name = self._name
        version = old_metadata.writes + 1
        moves = [
            [f"{name}{rel_path}", f"_{name}/{version:08d}-replaced{rel_path}"]
            for rel_path in replaced_paths
        ]
        moves += [
            [f"_{name}/{source}", f"{name}{rel_path}"]
            for source, rel_path in staged_moves
        ]
        new_metadata = replace(new_metadata, writes=version, moves=moves)
        self._storage.write_file(
            f"{self._side}/marker.json", json.dumps(asdict(new_metadata))
        )
        if self.path in _own_writes:
            _own_writes[self.path] += 1
        self._storage.finish_moves(self._parent, moves)
        return new_metadata

    def _begin(self) -> _TableMetadata:
        if not (self._storage.exists(self._side) or self._storage.exists(self.path)):
            _own_writes[self.path] = 0
        return self._marker()

    def _marker(self) -> _TableMetadata:
        if not self._storage.exists(f"{self._side}/marker.json"):
            return _TableMetadata()
        metadata = _TableMetadata(
            **json.loads(self._storage.read_text(f"{self._side}/marker.json"))
        )
        self._storage.finish_moves(self._parent, metadata.moves)
        return metadata

    def _places(
        self, metadata: _TableMetadata, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the existing directories of the given partitions or the whole table, relative to the table path."""
        is_full_table = (
            partitions is None
            or DEFAULT_PARTITION in partitions
            and not metadata.is_partitioned
        )
        candidate_paths = (
            [""]
            if is_full_table
            else [f"/{_PARTITION_COLUMN}={value}" for value in partitions]
        )
        return [
            rel_path
            for rel_path in candidate_paths
            if self._storage.exists(f"{self.path}{rel_path}")
        ]

    def _data_in(self, folder: str) -> list[str]:
        return [
            name
            for name in self._storage.names(folder)
            if not name.startswith(("_", "."))
        ]

    def _scan(self, metadata: _TableMetadata, rel_paths: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(metadata.schema)
        if not rel_paths:
            return empty_frame(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.path}{rel_path}" for rel_path in rel_paths)
        )
        return df.drop(_PARTITION_COLUMN) if metadata.is_partitioned else df


class Lake:
    """A directory of tables such as ``gold/clientes``. ``root`` defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "lake")

    def table(
        self, name: str, partition: Column | None = None, gather: bool = True
    ) -> Table:
        """Return a handle to the named table, which does not have to exist yet."""
        return Table(self.spark, f"{self.root}/{name}", partition, gather)

    def tables_in(self, *layers: str) -> dict[str, Table]:
        """Return the existing tables in the given layers, keyed by name."""
        storage = Storage(self.spark)
        folders = (
            (layer, name)
            for layer in layers
            for name in sorted(storage.names(f"{self.root}/{layer}"))
        )
        # An empty table may have only its metadata directory.
        table_names = (
            f"{layer}/{name[1:]}" for layer, name in folders if name.startswith("_")
        )
        return {
            name: table for name in table_names if (table := self.table(name)).exists()
        }

    def progress_folder(self, name: str) -> str:
        """Return the checkpoint location for a table's stream. It is in the lake because the two must stay in sync."""
        return f"{self.root}/checkpoints/{name}"


def _column_types(schema: StructType) -> set[tuple[str, str]]:
    return {(column.name, column.dataType.simpleString()) for column in schema}


def _path_and_parents(file_path: str) -> list[str]:
    return [file_path, file_path.rpartition("/")[0], ""]
