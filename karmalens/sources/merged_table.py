"""A keyed, merge-on-read Parquet table that applies each batch of changes exactly once."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from karmalens.session import can_broadcast, create_local_df
from karmalens.sources import storage
from karmalens.sources.outputs import is_published, publish_parquet

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_PART_NAME_PATTERN = re.compile(rf"[0-9]+-(?:{_SNAPSHOT}|{_CHANGES})")


class MergedTable:
    """A table stored as a snapshot directory plus one change set directory per subsequent batch.

    ``combine`` reduces rows to one per value of the non-null ``keys``, e.g. by summing counts or
    keeping the latest row. Reads merge the snapshot with the change sets. A merge compacts them
    into a new snapshot only when the change sets reach half the snapshot's size or their count
    reaches ``max_change_sets``, so the cost of most merges depends only on the batch size.

    Merges never modify existing directories and incomplete writes are ignored, so a failure at any
    point leaves the previous state readable. Concurrent writers are not supported. An instance sees
    the table as of when it was opened, plus its own merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ddl: str,
        combine: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = ("user_id",),
        max_change_sets: int = 64,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._ddl = ddl
        self._columns = StructType.fromDDL(ddl).names
        self._combine = combine
        self._keys = list(keys)
        self._max_change_sets = max_change_sets
        self._parts = self._live_parts()

    @property
    def last_batch(self) -> int | None:
        """The ID of the last merged batch, or None if no batch has been merged."""
        return int(self._parts[-1].partition("-")[0]) if self._parts else None

    @property
    def next_batch(self) -> int:
        """The next available batch ID."""
        return self.last_batch + 1 if self._parts else 0

    def merge(self, batch_id: int, changes_df: DataFrame) -> bool:
        """Merge a batch with at most one row per key. Return False if it was already applied."""
        if self._parts and batch_id <= self.last_batch:
            return False
        output_df = changes_df.select(*self._columns)
        retained_parts = self._parts
        if self._needs_snapshot():
            output_df = self._snapshot_with(
                self._rows_of(retained_parts[1:]).unionByName(output_df)
            )
            retained_parts = []
        part_name = f"{batch_id:020d}-{_CHANGES if retained_parts else _SNAPSHOT}"
        publish_parquet(output_df, self.folder, part_name)
        self._parts = [*retained_parts, part_name]
        return True

    def read(self) -> DataFrame:
        """Return the current state of the table, with one row per key."""
        if not self._parts:
            return create_local_df(self.spark, [], self._ddl)
        if len(self._parts) == 1:
            return self._rows_of(self._parts)
        return self._snapshot_with(self._rows_of(self._parts[1:]))

    def superseded(self) -> list[str]:
        """List the directories older than the current snapshot, which a retention job may delete."""
        snapshot_name = min(self._parts, default="")
        return [self._path(name) for name in self._all_parts() if name < snapshot_name]

    def _needs_snapshot(self) -> bool:
        if len(self._parts) < 2:
            return False
        snapshot_size, *change_sizes = (
            storage.get_dir_size(self.spark, self._path(p)) for p in self._parts
        )
        return (
            len(change_sizes) >= self._max_change_sets
            or 2 * sum(change_sizes) >= snapshot_size
        )

    def _snapshot_with(self, changes_df: DataFrame) -> DataFrame:
        snapshot_df = self._rows_of(self._parts[:1])
        if can_broadcast(snapshot_df) or not can_broadcast(changes_df):
            return self._combine(snapshot_df.unionByName(changes_df)).select(
                *self._columns
            )
        # Large snapshot, few changes: broadcast the changed keys to shuffle only the matching rows.
        changed_keys_df = broadcast(changes_df.select(*self._keys))
        matched_df = snapshot_df.join(changed_keys_df, self._keys, "left_semi")
        unmatched_df = snapshot_df.join(changed_keys_df, self._keys, "left_anti")
        merged_df = unmatched_df.unionByName(
            self._combine(matched_df.unionByName(changes_df))
        )
        return merged_df.select(*self._columns)

    def _rows_of(self, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(self._ddl).parquet(*map(self._path, parts))

    def _live_parts(self) -> list[str]:
        parts: list[str] = []
        for name in reversed(self._all_parts()):
            if is_published(self.spark, self._path(name)):
                parts.insert(0, name)
                if name.endswith(_SNAPSHOT):
                    break
        return parts

    def _all_parts(self) -> list[str]:
        return list(
            filter(
                _PART_NAME_PATTERN.fullmatch,
                storage.list_names(self.spark, self.folder),
            )
        )

    def _path(self, name: str) -> str:
        return storage.join(self.folder, name)
