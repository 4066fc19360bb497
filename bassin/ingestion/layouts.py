"""Alternative storage layouts for downstream consumers: JSON Lines, and typed offers partitioned by year."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    format_string,
    from_json,
    lit,
    ltrim,
    map_values,
    regexp_extract,
    regexp_replace,
    size,
    transform,
    when,
)

from bassin.datasets import DATASETS, OFFERS, Dataset
from bassin.ingestion.files import ParsedFiles
from bassin.operators.frames import with_column_once
from bassin.operators.joins import broadcast_if_small
from bassin.session import with_session_settings
from bassin.storage.filesystem import is_folder
from bassin.storage.folder import Folder
from bassin.storage.parquet import LARGE_ROW_SETTINGS
from bassin.storage.partitioned import PartitionedTable
from bassin.storage.warehouse import RAW, STAGING, Warehouse
from bassin.vocabulary import TOTAL


class JsonLinesExport:
    """Exports raw records, one per line, to `RAW/ndjson/<source>/<file_id>_<piece>.json`.

    The `RAW/ndjson_files` table maps each file ID to its landing path.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.location = warehouse.path(RAW, "ndjson")

    def replace(self, parsed_files: ParsedFiles) -> None:
        """Write the export to a temporary folder and swap it in, archiving the previous one under `RAW/superseded`."""
        root = self._warehouse.folder(RAW)
        splits = self._warehouse.replace(
            RAW, "ndjson_files", parsed_files.totals().filter("piece_records > 0")
        )
        # Valid JSON has line breaks only between tokens, so replacing them with spaces is safe.
        lines = transform(
            "records", lambda record: regexp_replace(record, "[\r\n]", " ")
        )
        contents = parsed_files.beside_records(broadcast_if_small(splits)).select(
            format_string("%s/%d_%06d.json", "source_name", "file_id", "piece").alias(
                "path"
            ),
            concat(array_join(lines, "\n"), lit("\n")).cast("binary").alias("content"),
        )
        with Folder(root).workspace() as temp_dir:

            def write_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                folder = Folder(root)
                for file in (file for batch in batches for file in batch.to_pylist()):
                    folder.write(
                        f"{temp_dir}/ndjson/{file['path']}",
                        file["content"],
                        drafts=temp_dir,
                    )
                yield from ()

            for dataset in DATASETS:
                Folder(root).create(f"{temp_dir}/ndjson/{dataset.name}")
            with_session_settings(contents, LARGE_ROW_SETTINGS).mapInArrow(
                write_partition, "path string"
            ).write.format("noop").mode("append").save()
            if is_folder(self._warehouse.spark, self.location):
                Folder(root).move("ndjson", f"superseded/ndjson-before-{temp_dir}")
            Folder(root).move(f"{temp_dir}/ndjson", "ndjson")

    def counts(self) -> DataFrame:
        """Count the exported lines, top-level fields and null top-level fields for each landed file."""
        path_pattern = r"/([^/]+)/(-?\d+)_\d+\.json$"
        lines = self._warehouse.spark.read.text(
            self.location, recursiveFileLookup=True
        ).select(
            regexp_extract("_metadata.file_path", path_pattern, 2)
            .cast("bigint")
            .alias("file_id"),
            regexp_extract("_metadata.file_path", path_pattern, 1).alias("source_name"),
            "value",
        )
        is_object = ltrim("value", lit(" \t")).startswith("{")
        fields = from_json(when(is_object, col("value")), "map<string, string>")
        return (
            with_column_once(lines, "values", coalesce(map_values(fields), array()))
            .groupBy("file_id", "source_name")
            .agg(
                count("*").alias("line_count"),
                F.sum(size("values")).alias("field_count"),
                F.sum(size("values") - size(array_compact("values"))).alias(
                    "null_count"
                ),
            )
        )


def compute_control_totals(typed_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute the row count and the main measure's count and sum for each raw period string."""
    return typed_df.groupBy(col(dataset.period).alias("period_text")).agg(
        count("*").alias("row_count"),
        count(dataset.measure).alias("value_count"),
        F.sum(col(dataset.measure).cast("double")).alias("value_sum"),
    )


class OffersByYear:
    """Typed offers partitioned by year. Offers with a null date go in a separate partition."""

    def __init__(self, warehouse: Warehouse):
        columns = ", ".join(
            f"{field.name} {field.kind.value}" for field in OFFERS.fields
        )
        table = warehouse.table(
            STAGING, "offers_by_year", f"record_id bigint, {columns}"
        )
        self._table = PartitionedTable(table, "annee", F.year("date"))

    def replace_all(self, offers: DataFrame) -> None:
        self._table.replace(offers)

    def replace_year(self, offers: DataFrame, year: int) -> None:
        """Overwrite the `year` partition with the matching `offers`, even if none match. Other partitions are untouched."""
        self._table.replace(offers.filter(F.year("date") == year), [year])

    def read_year(self, year: int) -> DataFrame:
        return self._table.read([year])


def compute_monthly_offer_totals(offers: DataFrame) -> DataFrame:
    """Compute row, territory and offer counts by month and offer type, excluding the published total rows."""
    return (
        offers.filter(col("type_d_emploi") != TOTAL)
        .groupBy("date", "type_d_offre_d_emploi")
        .agg(
            count("*").alias("row_count"),
            count_distinct("code_departement").alias("territories"),
            F.sum(OFFERS.measure).alias("offers"),
        )
    )
