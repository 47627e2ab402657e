"""Parquet tables with atomic commits, for jobs that persist results between runs.

Each write puts its rows in a new directory, then publishes a numbered commit file listing the
directories that make up the table. Readers use the latest commit, so a partial write is never
visible and the previous version stays readable. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weftline.errors import ConcurrentWriteError
from weftline.sources.files import Files, ManagedDirectory

# Idempotency key for a write: any string for a batch load, the micro-batch id for a stream.
LoadId = str | int

# A table is compacted into one directory after this many appends, to keep file listing fast.
MAX_PARTS = 512


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version, including its applied loads and any bucket ``layouts``."""

    version: int = 0
    parts: list[str] = field(default_factory=list)
    named_loads: list[str] = field(default_factory=list)
    last_batch: int = -1
    layouts: dict[str, dict] = field(default_factory=dict)

    def includes(self, load: LoadId | None) -> bool:
        return (
            load <= self.last_batch
            if isinstance(load, int)
            else load in self.named_loads
        )

    def followed_by(self, parts: list[str], load: LoadId | None) -> Commit:
        return Commit(
            self.version + 1,
            parts,
            [*self.named_loads, load] if isinstance(load, str) else self.named_loads,
            load if isinstance(load, int) else self.last_batch,
        )


class VersionedTable:
    """A table whose writes are atomic, and idempotent per ``load``.

    Directories written by this instance are deleted once neither the current nor the previous
    version references them. Those from earlier runs are retained; ``unused_folders`` lists them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._files = Files(spark)
        self._written: list[ManagedDirectory] = []
        self._known_version: int | None = None

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def head(self) -> Commit:
        """Return the latest commit, or version 0 if the table has never been written."""
        if self._known_version is None:
            names = self._files.names_in(f"{self.path}/commits")
            versions = [
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ]
            self._known_version = max(versions, default=0)
        while self._files.exists(self._commit_path(self._known_version + 1)):
            self._known_version += 1
        if self._known_version == 0:
            return Commit()
        return Commit(
            **json.loads(self._files.read_text(self._commit_path(self._known_version)))
        )

    def exists(self) -> bool:
        return self.head().version > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame remains valid through one subsequent write."""
        return self._read_folders(self.head().parts)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Semi-join the current snapshot with ``keys`` on all columns of ``keys``."""
        return self.read().join(keys, keys.columns, "left_semi")

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the columns of ``rows`` to match the table schema."""
        return rows.select(
            [F.col(column.name).cast(column.dataType) for column in self.schema]
        )

    def append(self, rows: DataFrame, load: LoadId | None = None) -> None:
        if len(self.head().parts) < MAX_PARTS:
            self._write(rows, load, keep_rows=True)
        else:
            self.replace(self.read().unionByName(self.conform(rows)), load)

    def replace(self, rows: DataFrame, load: LoadId | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from ``read()``."""
        self._write(rows, load, keep_rows=False)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories, safe to delete once they have no readers."""
        referenced_names = {"commits", *self.head().parts}
        names = self._files.names_in(self.path)
        return [f"{self.path}/{name}" for name in names if name not in referenced_names]

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in names]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, load: LoadId | None, keep_rows: bool) -> None:
        head = self.head()
        if head.includes(load):
            return
        part_dir = self._new_part()
        self.conform(rows).write.parquet(part_dir.path)
        parts = [*head.parts, part_dir.name] if keep_rows else [part_dir.name]
        self._publish(head, head.followed_by(parts, load))

    def _new_part(self) -> ManagedDirectory:
        self._written.append(self._files.new_folder(self.path, "part"))
        return self._written[-1]

    def _publish(self, head: Commit, commit: Commit) -> None:
        try:
            self._files.publish_text(
                self._commit_path(commit.version), json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another writer"
            ) from error

        referenced_parts = {*head.parts, *commit.parts}
        for expired_dir in [
            part_dir
            for part_dir in self._written
            if part_dir.name not in referenced_parts
        ]:
            expired_dir.remove()
            self._written.remove(expired_dir)


class UpsertTable:
    """A keyed merge-on-read table that avoids a full rewrite for each small update.

    ``resolve`` reduces rows to one per key and must accept its own output as input. An upsert
    appends only the incoming rows, and readers resolve them against the existing ones. After
    ``max_parts`` upserts, the table is compacted to one row per key.
    """

    def __init__(
        self,
        table: VersionedTable,
        resolve: Callable[[DataFrame], DataFrame],
        max_parts: int = 16,
    ):
        self.table = table
        self._resolve = resolve
        self._max_parts = max_parts

    def upsert(self, rows: DataFrame, load: LoadId | None = None) -> None:
        rows = self.table.conform(rows)
        if len(self.table.head().parts) < self._max_parts:
            self.table.append(self._resolve(rows), load)
        else:
            self.table.replace(self._resolve(self.table.read().unionByName(rows)), load)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return one row per key. If ``keys`` is given, resolve only the matching rows."""
        return self._resolve(
            self.table.read() if keys is None else self.table.lookup(keys)
        )
