"""File eligibility rules and JSON record parsing for landed files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    btrim,
    col,
    forall,
    lit,
    ltrim,
    nullif,
    posexplode,
    regexp_extract,
    replace,
    split,
    transform,
    when,
    zeroifnull,
)

from bassin.datasets import DATASETS
from bassin.functions.json_text import (
    serialize_elements,
    is_json,
    quote_decimals,
    numbers_restored,
    with_parsed_json,
)
from bassin.ingestion.pieces import ARRAY, LINES, RECORDS_LAYOUT
from bassin.operators.frames import with_column_once
from bassin.storage.scratch import materialize_large_rows

FILE_VERSION_COLUMNS = ("file_id", "file_path", "landed_at")

_CURRENT_FOLDER_PATTERN = (
    f"^raw/({'|'.join(dataset.name for dataset in DATASETS)})/current/"
)


def source_name() -> Column:
    """Extract the source name from `file_path`, or null if the file is not in a source's current folder."""
    return nullif(
        regexp_extract("file_path", _CURRENT_FOLDER_PATTERN, 1), lit("")
    ).alias("source_name")


def in_current_folder() -> Column:
    return col("file_path").rlike(_CURRENT_FOLDER_PATTERN)


def is_eligible() -> Column:
    """Check whether a file is eligible for ingestion: a `.json` or `.json.gz` file in a current folder."""
    path = col("file_path")
    return in_current_folder() & (path.endswith(".json") | path.endswith(".json.gz"))


def with_records(splits: DataFrame) -> DataFrame:
    """Replace each file split's text with its parsed `records`, which are null for invalid or ineligible splits.

    A top-level JSON array yields one record per element, and any other single JSON value yields one record.
    Otherwise the text is parsed as JSON Lines: blank lines are skipped, and any invalid line rejects the file.
    """
    text = col("file_text")
    elements = col("elements")
    whitespace = lit(" \t\r\n")
    is_array_split = col("layout").eqNullSafe(ARRAY)
    is_lines_split = col("layout").eqNullSafe(LINES)
    starts_with_bracket = ltrim(text, whitespace).startswith("[")
    all_lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    lines = F.filter(all_lines, lambda line: ltrim(line, whitespace) != "")
    records = (
        when(
            ~is_eligible() | (is_array_split & (zeroifnull(array_size(elements)) == 0)),
            None,
        )
        .when(col("layout") == RECORDS_LAYOUT, split(text, "\n"))
        .when(
            elements.isNotNull(),
            transform(
                serialize_elements(elements, col("array_text")), numbers_restored
            ),
        )
        .when(
            ~starts_with_bracket & ~is_lines_split & is_json(text),
            array(btrim(text, whitespace)),
        )
        .when(forall(lines, is_json), lines)
    )
    array_text = when(
        is_eligible() & starts_with_bracket & ~is_lines_split, quote_decimals(text)
    )
    arrays = with_parsed_json(
        with_column_once(splits, "array_text", array_text),
        "elements",
        "array_text",
        "array<string>",
    )
    return with_column_once(arrays, "records", records).select(
        *FILE_VERSION_COLUMNS,
        source_name(),
        "piece",
        "is_gone",
        "records",
        array_size("records").alias("piece_records"),
    )


def with_file_totals(splits: DataFrame) -> DataFrame:
    """Add each file's `outcome` and `record_count`, and each split's record offset (`items_before`).

    Files that were overwritten or deleted since they were listed are dropped.
    """
    file_window = Window.partitionBy("file_id", "file_path")
    split_record_count = col("piece_records")
    is_invalid = bool_or(split_record_count.isNull()).over(file_window)
    totals = {
        "outcome": when(~is_eligible(), "ignored")
        .when(is_invalid, "rejected")
        .otherwise("loaded"),
        "record_count": when(is_invalid, 0).otherwise(
            F.sum(split_record_count).over(file_window)
        ),
        "items_before": F.sum(split_record_count).over(file_window.orderBy("piece"))
        - split_record_count,
        "is_gone": bool_or("is_gone").over(file_window),
    }
    return splits.withColumns(totals).filter("NOT is_gone").drop("is_gone")


def get_file_outcomes(splits: DataFrame) -> DataFrame:
    """Return one row per file with its `outcome` (loaded, rejected or ignored) and `record_count`."""
    totals = with_file_totals(splits.drop("records"))
    return totals.select(
        *FILE_VERSION_COLUMNS, "source_name", "outcome", "record_count"
    ).distinct()


def explode_records(splits: DataFrame, record_offset: Column | int = 0) -> DataFrame:
    """Explode `records` into one `raw_data` row per record, with a 1-based `item_number`."""
    exploded = splits.select("*", posexplode("records").alias("position", "raw_data"))
    item_number = (col("position") + 1 + record_offset).cast("int")
    return exploded.withColumn("item_number", item_number).drop("position", "records")


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed file splits, materialized in shared storage because a file may be overwritten before a task is retried."""

    pieces: DataFrame

    @classmethod
    def of(cls, splits: DataFrame) -> "ParsedFiles":
        return cls(materialize_large_rows(with_records(splits)))

    def totals(self) -> DataFrame:
        """Return the splits with their file totals, dropping `records` first to keep them out of the shuffle."""
        return with_file_totals(self.pieces.drop("records"))

    def beside_records(self, totals: DataFrame) -> DataFrame:
        """Join `records` back onto `totals`, keeping only loaded files."""
        join_keys = ["file_id", "file_path", "piece"]
        return (
            self.pieces.select(*join_keys, "records")
            .join(totals, join_keys)
            .filter("outcome = 'loaded'")
        )
