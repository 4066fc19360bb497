"""A warehouse with one folder and one catalog schema per layer."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bassin.functions.columns import sql_literal
from bassin.storage.change_sets import build_merge_query
from bassin.storage.filesystem import qualify_location
from bassin.storage.scratch import scratch_folder
from bassin.storage.table import Table

RAW = "RAW"
STAGING = "STAGING"
INTERMEDIATE = "INTERMEDIATE"
MARTS = "MARTS"
QUALITY = "QUALITY"
HISTORY = "HISTORY"
LIVE = "LIVE"
DEFAULT_SCHEMA = "PUBLIC"


def schema_name(layer: str | None, default: str = DEFAULT_SCHEMA) -> str:
    """Return the trimmed, uppercased layer name, or `default` if it is missing or blank."""
    return (layer or "").strip().upper() or default


class Warehouse:
    """Manages tables stored at `<location>/<SCHEMA>/<name>` and registered as `<catalog_prefix><SCHEMA>.<name>`.

    A trial warehouse is used for a single run. Its tables are only added to the catalog when explicitly registered.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        catalog_prefix: str = "",
        is_trial: bool = False,
    ):
        self.spark = spark
        self.location = qualify_location(spark, location)
        self.catalog_prefix = catalog_prefix
        self.is_trial = is_trial
        self._tables: dict[str, Table] = {}

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> "Warehouse":
        """Open the warehouse at `location`, or create a trial warehouse in the shared scratch folder if it is None."""
        if location is not None:
            return cls(spark, location)
        return cls(
            spark,
            scratch_folder(spark, "warehouse"),
            f"trial_{uuid4().hex[:12]}_",
            is_trial=True,
        )

    def folder(self, layer: str | None) -> str:
        return f"{self.location}/{schema_name(layer)}"

    def path(self, layer: str | None, name: str) -> str:
        return f"{self.folder(layer)}/{name}"

    def sql_name(self, layer: str | None, name: str) -> str:
        return f"{self._catalog_schema(layer)}.`{name}`"

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, inside the warehouse so it is retained or moved with the tables."""
        return f"{self.location}/checkpoints/{stream_name}"

    def table(
        self, layer: str | None, name: str, schema: StructType | str | None = None
    ) -> Table:
        location = self.path(layer, name)
        return self._tables.setdefault(location, Table(self.spark, location, schema))

    def replace(
        self,
        layer: str | None,
        name: str,
        df: DataFrame,
        cluster_by: Sequence[str] = (),
    ) -> DataFrame:
        """Atomically overwrite a table and return a DataFrame over the written data."""
        table = self.table(layer, name)
        commit = table.replace(df, cluster_by)
        return table.read([commit]) if self.is_trial else self.register(layer, name)

    def register(self, layer: str | None, name: str) -> DataFrame:
        """Register the current version of a full-refresh table in the catalog and return its data.

        A table with change sets on top of its last full write is registered as a view.
        """
        table = self.table(layer, name)
        sql_name = self.sql_name(layer, name)
        catalog = self.spark.catalog
        commits = table.commits()
        df, (base_path, *change_set_paths) = table.read(commits), map(
            table.folder, commits
        )
        self._create_schema(layer)
        table_type = (
            catalog.getTable(sql_name).tableType
            if catalog.tableExists(sql_name)
            else None
        )
        if table_type == "EXTERNAL" and not change_set_paths:
            self.spark.sql(
                f"ALTER TABLE {sql_name} SET LOCATION {sql_literal(base_path)}"
            )
            return df
        if table_type in ("EXTERNAL", "VIEW"):
            # Dropping an external table or a view does not delete any data files.
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {sql_name}"
            )
        if change_set_paths:
            self.replace_view(
                layer, name, build_merge_query(self.spark, base_path, change_set_paths)
            )
        else:
            schema_ddl = df.schema.toDDL()
            self.spark.sql(
                f"CREATE TABLE {sql_name} ({schema_ddl}) USING parquet LOCATION {sql_literal(base_path)}"
            )
        return df

    def replace_view(self, layer: str | None, name: str, query: str) -> DataFrame:
        self._create_schema(layer)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(layer, name)} AS {query}"
        )
        return self.spark.table(self.sql_name(layer, name))

    def _catalog_schema(self, layer: str | None) -> str:
        return f"`{self.catalog_prefix}{schema_name(layer)}`"

    def _create_schema(self, layer: str | None) -> None:
        location = sql_literal(self.folder(layer))
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._catalog_schema(layer)} LOCATION {location}"
        )
