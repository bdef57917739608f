"""Keyed merge-on-read Parquet tables backed by an append-only change log."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tipsight.operators.joins import KeySet
from tipsight.sources.storage import SharedPath

BATCH_COLUMN = "batch_id"

_GENERATION = "generation-"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_COMPLETE = "_COMPLETE"
# Estimated cost of opening a file, expressed in bytes scanned.
_FILE_COST = 4 << 20
_SMALLEST_COMPACTION = 256 << 20


class ChangeLog:
    """A merge-on-read table stored as a snapshot plus appended changes.

    The first column is the key, and each write holds at most one row per key. `merge` reduces
    entries to one row per key. Duplicate entries must not affect its result, so that an interrupted
    write can be retried safely. Update cost is proportional to the number of changed rows, and
    reads merge only the changed keys, regardless of table size.

    Once the changes cost sufficiently more to read than the snapshot, both are compacted into a new
    generation folder. Earlier generations are retained for active readers. Only one writer at a
    time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._root = SharedPath(spark, location)
        self._schema = StructType.fromDDL(schema).toNullable()
        self._key = self._schema.names[0]
        self._merge = merge

    def exists(self) -> bool:
        return self._current() is not None

    def entries(self) -> DataFrame:
        """Return the current snapshot and change rows without merging them."""
        folder = self._current()
        if folder is None:
            return self._spark.createDataFrame([], self._schema)
        return self._scan(folder / _SNAPSHOT, *_list_change_files(folder))

    def read(self, only: KeySet | None = None) -> DataFrame:
        """Return one merged row per key, optionally filtered to the keys in `only`."""
        folder = self._current()
        if folder is None:
            return self.entries()
        if only is not None:
            return self._merge(only.rows_in(self.entries()))
        snapshot = self._scan(folder / _SNAPSHOT)
        change_files = _list_change_files(folder)
        if not change_files:
            return snapshot
        changes = self._scan(*change_files)
        changed_keys = KeySet.of(changes, self._key)
        merged = self._merge(changed_keys.rows_in(snapshot).unionByName(changes))
        return changed_keys.other_rows_in(snapshot).unionByName(merged)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`. Readers see the old data until the write completes."""
        next_generation = max(self._generations(), default=0) + 1
        folder = self._root / f"{_GENERATION}{next_generation}"
        rows.to(self._schema).write.parquet((folder / _SNAPSHOT).uri)
        (folder / _CHANGES).make_folder()
        (folder / _COMPLETE).write_note(str(_estimate_read_cost(folder / _SNAPSHOT)))

    def append(self, changes: DataFrame) -> None:
        """Append changes, matching columns by name, and compact the table if needed."""
        folder = self._current()
        if folder is None:
            self.replace(changes)
            return
        changes.to(self._schema).write.parquet((folder / _CHANGES).uri, mode="append")
        snapshot_cost = int((folder / _COMPLETE).read_note() or 0)
        if (
            _estimate_read_cost(folder / _CHANGES)
            > snapshot_cost + _SMALLEST_COMPACTION
        ):
            self.compact()

    def compact(self) -> None:
        """Merge the changes into a new snapshot, sorted by key for data skipping on lookups."""
        self.replace(self._merge(self.entries()).orderBy(self._key))

    def _scan(self, *paths: SharedPath) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(path.uri for path in paths)
        )

    def _generations(self) -> list[int]:
        names = (
            name for name in self._root.child_names() if name.startswith(_GENERATION)
        )
        return sorted(
            (int(name.removeprefix(_GENERATION)) for name in names), reverse=True
        )

    def _current(self) -> SharedPath | None:
        folders = (
            self._root / f"{_GENERATION}{generation}"
            for generation in self._generations()
        )
        return next(
            (folder for folder in folders if (folder / _COMPLETE).exists()), None
        )


def make_latest_batch_merge(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function for full-row entries that keeps the latest per key by batch ID."""

    def merge(entries: DataFrame) -> DataFrame:
        value_columns = [name for name in entries.columns if name not in keys]
        latest_values = [
            F.max_by(name, BATCH_COLUMN).alias(name) for name in value_columns
        ]
        return entries.groupBy(*keys).agg(*latest_values)

    return merge


def _list_change_files(generation_folder: SharedPath) -> list[SharedPath]:
    """List files explicitly: Spark treats two reads of a folder as equal even if it has grown."""
    return [file for file, _ in (generation_folder / _CHANGES).data_files()]


def _estimate_read_cost(folder: SharedPath) -> int:
    file_count, total_bytes = folder.usage()
    return total_bytes + file_count * _FILE_COST
