"""Partitioned Parquet tables with atomic upserts.

Overwriting partitions in place leaves a partially applied increment if a job fails. Instead, the affected
partitions are written to a new folder, and a small commit file then records the current location of every
partition. Unaffected partitions are not rewritten. Each table supports only one writer at a time.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.hashing import symbol_hash_bucket
from tickerlake.sources.appended import PARQUET_OPTIONS, empty_frame
from tickerlake.sources.captures import capture_path
from tickerlake.sources.files import Folder

_GIGABYTE = 1 << 30
_MIN_BUCKETS = 2
_MAX_BUCKETS = 20_000

# Up to this many partitions, every task may write a file to each; above it, rows are rebalanced before writing.
_FEW_PARTITIONS_THRESHOLD = 4
_WRITERS_PER_PARTITION = 16

# Retention window: a snapshot stays available to active readers for this many subsequent commits.
KEPT_COMMITS = 10


@dataclass(frozen=True)
class Layout:
    """How finely stored tables are partitioned. Finer partitions mean less to rewrite, and more files."""

    period: str = "day"
    buckets: int = 256

    @classmethod
    def for_capture(cls, spark: SparkSession, data_dir: str, name: str) -> "Layout":
        """Choose a layout based on the size of the captured source table."""
        size_gb = Folder(spark, capture_path(data_dir, name)).size() / _GIGABYTE
        period = "quarter" if size_gb < 1 else "month" if size_gb < 30 else "day"
        return cls(period, min(max(math.ceil(size_gb), _MIN_BUCKETS), _MAX_BUCKETS))

    def by_period(self, day: Column) -> Column:
        return day if self.period == "day" else F.trunc(day, self.period)

    def by_symbol(self) -> Column:
        return symbol_hash_bucket(self.buckets)


class StoredTable:
    """A table at `path`, partitioned by the expression `part`, which must yield dates, numbers or simple strings."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, layout: Layout, part: Column
    ):
        self.spark = spark
        self.schema = schema
        self._layout = layout
        self._part = part.cast("string")
        self._data = Folder(spark, f"{path}/data")
        self._commits = Folder(spark, f"{path}/commits")
        self._own_folders: dict[str, int] = {}
        self._own_commits: list[str] = []

        self._commit = {
            "version": 0,
            "layout": asdict(layout),
            "parts": {},
            "notes": {},
        }
        if commit_files := self._commits.names():
            self._commit = json.loads(self._commits.read_text(commit_files[-1]))

    @property
    def notes(self) -> Mapping[str, object]:
        """Commit metadata recorded by writers, such as which increments have been applied."""
        return self._commit["notes"]

    @property
    def parts(self) -> set[str]:
        return set(self._commit["parts"])

    def outdated_folders(self) -> list[str]:
        """Return the data paths that no retained commit references, which the table's owner can safely delete."""
        commits = [
            json.loads(self._commits.read_text(name))
            for name in self._commits.names()[-KEPT_COMMITS:]
        ]
        referenced = {
            location.split("/")[0]
            for commit in commits
            for location in commit["parts"].values()
        }
        # A folder with a later version may belong to an in-progress commit.
        candidates = [
            name
            for name in self._data.names()
            if int(name.split("-")[0]) <= self._commit["version"]
        ]
        return [
            f"{self._data.path}/{name}" for name in candidates if name not in referenced
        ]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read committed rows from the given partitions, or from the whole table by default."""
        locations = self._commit["parts"]
        selected = sorted(locations if parts is None else locations.keys() & set(parts))
        if not selected:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self._data.path}/{locations[p]}" for p in selected]
        )

    def parts_of(self, rows: DataFrame, key_columns: Sequence[str] = ()) -> set[str]:
        """Return the partitions to read and rewrite for `rows`, or an empty set if the table is empty.

        If the key doesn't determine the partition, pass `key_columns` to also scan the stored keys for other
        partitions that contain a match.
        """
        if not self._commit["parts"]:
            return set()
        if key_columns:
            rows = rows.unionByName(
                self.read().join(
                    rows.select(*key_columns).distinct(), list(key_columns), "left_semi"
                )
            )
        return set(rows.select(F.collect_set(self._part)).first()[0])

    def upsert(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        notes: Mapping[str, object] | None = None,
        parts: set[str] | None = None,
    ) -> None:
        """Upsert `changes`, using `merge` to reduce the union of existing and new rows to one row per key.

        Pass `parts` if `parts_of(changes)` has already been computed.
        """
        parts = self.parts_of(changes) if parts is None else parts
        merged = merge(self.read(parts).unionByName(changes))
        self._commit_parts(
            parts,
            merged,
            notes or {},
            regroup=not 0 < len(parts) <= _FEW_PARTITIONS_THRESHOLD,
        )

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete all stored rows matching `keys` and insert `rows`, whose keys must be a subset of `keys`."""
        parts = self.parts_of(keys)
        self.overwrite(
            parts,
            self.read(parts).join(keys, keys.columns, "left_anti").unionByName(rows),
        )

    def overwrite(self, parts: set[str], rows: DataFrame) -> None:
        """Overwrite the partitions in `parts` with `rows`, creating new partitions as needed."""
        self._commit_parts(parts, rows, {}, regroup=True)

    def _commit_parts(
        self,
        parts: set[str],
        rows: DataFrame,
        notes: Mapping[str, object],
        regroup: bool,
    ) -> None:
        if self._commit["layout"] != asdict(self._layout):
            raise ValueError(
                f"{self._data.path} has the layout {self._commit['layout']}, not {self._layout}"
            )
        version = self._commit["version"] + 1
        folder = f"{version:012d}-{uuid.uuid4().hex[:8]}"
        output_df = rows.withColumn("part", self._part)
        if regroup:
            salt = F.pmod(F.hash(rows.columns[0]), _WRITERS_PER_PARTITION)
            output_df = (
                output_df.withColumn("_writer", salt)
                .hint("rebalance", "part", "_writer")
                .drop("_writer")
            )
        output_df.write.options(**PARQUET_OPTIONS).partitionBy("part").parquet(
            f"{self._data.path}/{folder}"
        )

        written = {
            name.removeprefix("part="): f"{folder}/{name}"
            for name in self._data.names(folder)
        }
        unchanged = {
            part: location
            for part, location in self._commit["parts"].items()
            if part not in parts
        }
        if conflicts := unchanged.keys() & written.keys():
            raise ValueError(
                f"Rows fall in partitions that were not to be replaced: {sorted(conflicts)}"
            )

        commit = self._commit | {
            "version": version,
            "parts": unchanged | written,
            "notes": {**self.notes, **notes},
        }
        self._commits.create_text(f"{version:012d}.json", json.dumps(commit))
        self._commit = commit
        self._own_folders[folder] = version
        self._own_commits.append(f"{version:012d}.json")
        self._remove_own_outdated_files()

    def _remove_own_outdated_files(self) -> None:
        """Delete expired data and commit files written by this instance. Files from earlier runs are preserved."""
        version = self._commit["version"]
        referenced = {
            location.split("/")[0] for location in self._commit["parts"].values()
        }
        for folder, last_referenced_version in list(self._own_folders.items()):
            if folder in referenced:
                self._own_folders[folder] = version
            elif version - last_referenced_version > KEPT_COMMITS:
                self._data.remove(folder)
                del self._own_folders[folder]
        if len(self._own_commits) > KEPT_COMMITS:
            self._commits.remove(self._own_commits.pop(0))
