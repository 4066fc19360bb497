"""A table that supports atomically overwriting individual partitions without affecting the others."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from bassin.storage.filesystem import glob, make_folder
from bassin.storage.table import DELTA, FULL, Commit, Table


@dataclass(frozen=True)
class PartitionedTable:
    """Stores rows in `<name>=<value>` folders, where the `value` expression yields a number or path-safe string.

    Each partition is read from the latest commit that has a folder for it, even if that folder is empty.
    """

    table: Table
    name: str
    value: Column

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Files in pruned partitions are neither listed nor opened."""
        folder_by_value = {
            folder.rpartition("=")[2]: folder for folder in self._folders()
        }
        selected = (
            folder_by_value.keys()
            if partitions is None
            else folder_by_value.keys() & map(str, partitions)
        )
        return self.table.spark.read.schema(self.table.schema).parquet(
            *map(folder_by_value.get, selected)
        )

    def replace(self, df: DataFrame, partitions: Collection | None = None) -> None:
        """Overwrite the whole table, or only `partitions`, which must cover every row of `df`."""
        commit = Commit.new(
            self.table.next_version(), FULL if partitions is None else DELTA
        )
        for value in partitions or ():
            make_folder(
                self.table.spark, f"{self.table.folder(commit)}/{self.name}={value}"
            )
        # Rebalance so that small partitions produce few files and large ones are split across tasks.
        self.table.write(
            df.withColumn(self.name, self.value).hint("rebalance", self.name),
            commit,
            self.name,
        )

    def superseded(self) -> list[str]:
        """List the obsolete folders that new readers no longer use."""
        folders = self._folders()
        active_folders = set(
            {folder.rpartition("=")[2]: folder for folder in folders}.values()
        )
        return self.table.superseded() + [
            folder for folder in folders if folder not in active_folders
        ]

    def _folders(self) -> list[str]:
        """List the partition folders of committed writes, oldest first."""
        commit_folders = {commit.folder_name for commit in self.table.commits()}
        folders = glob(self.table.spark, f"{self.table.location}/v*/{self.name}=*")
        return [folder for folder in folders if folder.split("/")[-2] in commit_folders]
