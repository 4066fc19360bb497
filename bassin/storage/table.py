"""Versioned tables that stay readable if a job fails mid-write.

Each write is a regular Spark write to a new versioned folder and is committed once Spark creates
the `_SUCCESS` marker. Files are never overwritten or deleted: `Table.superseded` lists the
folders that a retention policy may remove.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from bassin.operators.latest import latest_per_key
from bassin.storage.change_sets import to_change_set, build_merge_query
from bassin.storage.filesystem import glob

FULL, DELTA, CHANGES = "full", "delta", "changes"


class Commit(NamedTuple):
    """A single write: `full` replaces all earlier commits, `delta` appends, and `changes` applies a change feed."""

    version: int
    kind: str
    token: str

    @classmethod
    def new(cls, version: int, kind: str = DELTA) -> "Commit":
        return cls(version, kind, uuid4().hex[:12])

    @property
    def folder_name(self) -> str:
        return f"v{self.version:08d}-{self.kind}-{self.token}"


@dataclass
class Table:
    """A single-writer table with atomic overwrites and appends.

    If `schema` is set, reading before the first write returns an empty DataFrame.
    """

    spark: SparkSession
    location: str
    schema: StructType | str | None = None
    file_format: str = "parquet"

    def commits(self) -> list[Commit]:
        """Return the completed commits that make up the current table version, oldest first."""
        completed = self._finished()
        base_index = max(
            (index for index, commit in enumerate(completed) if commit.kind == FULL),
            default=0,
        )
        return completed[base_index:]

    def exists(self) -> bool:
        return bool(self._finished())

    def next_version(self) -> int:
        return max((commit.version + 1 for commit in self._finished()), default=0)

    def folder(self, commit: Commit) -> str:
        return f"{self.location}/{commit.folder_name}"

    def superseded(self) -> list[str]:
        """List the obsolete commit folders that new readers no longer use."""
        active_commits = self.commits()
        return [
            self.folder(commit)
            for commit in self._finished()
            if commit not in active_commits
        ]

    def read(self, commits: Collection[Commit] | None = None) -> DataFrame:
        """Read the current table version, or only `commits`. The result is isolated from later writes."""
        commits = self.commits() if commits is None else commits
        folders = [self.folder(commit) for commit in commits]
        if any(commit.kind == CHANGES for commit in commits):
            return self.spark.sql(
                build_merge_query(self.spark, folders[0], folders[1:])
            )
        if not folders and self.schema is None:
            raise FileNotFoundError(f"no table is stored at {self.location}")
        return self.spark.read.load(folders, self.file_format, self.schema)

    def replace(self, df: DataFrame, cluster_by: Sequence[str] = ()) -> Commit:
        return self.write(
            cluster_by_keys(df, cluster_by), Commit.new(self.next_version(), FULL)
        )

    def amend(self, change_feed: DataFrame, keys: Sequence[str]) -> Commit:
        """Commit a change feed on top of a full write, without reading or rewriting existing data files."""
        return self.write(
            to_change_set(change_feed, keys), Commit.new(self.next_version(), CHANGES)
        )

    def append(self, df: DataFrame) -> Commit:
        return self.write(df, Commit.new(self.next_version()))

    def append_batch(self, df: DataFrame, batch_id: int) -> Commit:
        """Append a micro-batch idempotently, skipping the write if `batch_id` is already committed."""
        existing_commits = [
            commit for commit in self._finished() if commit.version == batch_id
        ]
        return (
            existing_commits[0]
            if existing_commits
            else self.write(df, Commit.new(batch_id))
        )

    def write(
        self, df: DataFrame, commit: Commit, partition_by: str | None = None
    ) -> Commit:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(self.folder(commit), self.file_format, "append", partition_by)
        if commit.kind != CHANGES and not partition_by:
            self.schema = df.schema
        return commit

    def _finished(self) -> list[Commit]:
        names = (
            marker.split("/")[-2]
            for marker in glob(self.spark, f"{self.location}/v*-*-*/_SUCCESS")
        )
        return [
            Commit(int(version[1:]), kind, token)
            for version, kind, token in (name.split("-") for name in names)
        ]


class KeyedTable:
    """A table with one row per key, updated by micro-batch upserts.

    Each batch writes only its changed rows, and reads deduplicate to the latest row per key. Every
    `compact_every` batches, the changes are compacted into a full commit to bound the read cost.
    """

    def __init__(self, table: Table, keys: Sequence[str], compact_every: int = 16):
        self.table = table
        self.keys = list(keys)
        self.compact_every = compact_every

    def exists(self) -> bool:
        return self.table.exists()

    def read(self) -> DataFrame:
        commits = self.table.commits()
        return (
            self.table.read(commits)
            if len(commits) <= 1
            else self._newest(self._versioned(commits))
        )

    def upsert(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert `changes` and return the rows written by this batch.

        Replaying an already committed batch leaves the table unchanged.
        """
        commits = self.table.commits()
        if commits and commits[-1].version > batch_id:
            raise ValueError(
                f"{self.table.location} is ahead of its stream; was the stream's checkpoint lost?"
            )
        if commits and commits[-1].version == batch_id:
            # Write to the noop sink, because a stateful query only commits its state when its output is consumed.
            changes.write.format("noop").mode("append").save()
            commit = commits[-1]
        elif len(commits) < self.compact_every:
            commit = self.table.write(changes, Commit.new(batch_id))
        else:
            versioned_df = self._versioned(commits).unionByName(
                changes.withColumn("_version", lit(batch_id))
            )
            commit = self.table.write(
                self._newest(versioned_df), Commit.new(batch_id, FULL)
            )
        return self.table.read([commit])

    def _versioned(self, commits: Sequence[Commit]) -> DataFrame:
        version = regexp_extract(
            "_metadata.file_path", r"/v(\d+)-[^/]+/[^/]+$", 1
        ).cast("bigint")
        return self.table.read(commits).withColumn("_version", version)

    def _newest(self, df: DataFrame) -> DataFrame:
        columns = [column for column in df.columns if column != "_version"]
        value_columns = [column for column in columns if column not in self.keys]
        return latest_per_key(df, self.keys, value_columns, by="_version").select(
            *columns
        )


def cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort by `keys` so that readers can skip files using Parquet statistics.

    A row hash acts as a salt that spreads skewed keys across partitions. It excludes double columns because a
    retried task may sum them in a different order, and partition assignment must stay deterministic.
    """
    if not keys:
        return df
    hash_columns = [name for name, dtype in df.dtypes if dtype != "double"]
    return df.repartitionByRange(*keys, xxhash64(*hash_columns)).sortWithinPartitions(
        *keys
    )
