"""Derive pagination state from a response log: which requests each run requires, and which succeeded.

A run is identified by source, zone and run date, and queries one year at a time. With offset pagination,
a probe request first gets the year's record count, which determines the pages. With page-number pagination,
pages are read until one no longer indicates a next page. A request's accepted response (`answer`) is its
first with HTTP status 200 and a JSON object body. If any required request has none, the whole run fails.

Response bodies are reduced to summary values during the scan, so they are not shuffled here.
"""

from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    try_subtract,
    when,
    zeroifnull,
)

from bassin.datasets import DATASETS, PaginationMode, per_source
from bassin.functions.arithmetic import sum_where
from bassin.functions.json_text import with_parsed_json
from bassin.operators.joins import lookup_join
from bassin.operators.parallelism import repartition_for_parsing
from bassin.storage.scratch import checkpoint

ZONE_KEY = ("source_name", "zone_code")
RUN_KEY = (*ZONE_KEY, "run_date")
RUN_YEAR_KEY = (*RUN_KEY, "query_year")

# Page limit for page-number pagination, in case a service never reports its last page.
MAX_PAGES = 500

# Page indexes are zero-based in every pagination mode; the probe request precedes them.
PROBE_PAGE_INDEX = -1

_PAGES_PER_BLOCK = 10_000
_IDS_PER_LOG = Decimal(2**64)


def offset_response_ids(responses: DataFrame, n_logs: Column) -> DataFrame:
    """Offset response IDs past `n_logs` earlier logs, so earlier responses take precedence when the logs are unioned."""
    return responses.withColumn(
        "response_id",
        (col("response_id") + n_logs * _IDS_PER_LOG).cast("decimal(38, 0)"),
    )


def is_from_later_log() -> Column:
    return col("response_id") >= _IDS_PER_LOG / 2


class ResponseLogState:
    """The state of the runs in a response log. Set `count_records` to also count the records on each page."""

    def __init__(self, responses: DataFrame, count_records: bool = False):
        self.requests = checkpoint(_summarise_requests(responses, count_records))

    @cached_property
    def years(self) -> DataFrame:
        """The `announced` count and `pages_needed` per run and year. Out-of-range years are grouped under a null year."""
        page_index = col("page_index")
        announced = col("announced")
        run_years = self.requests.groupBy(*RUN_YEAR_KEY).agg(
            F.max(
                when(
                    (page_index == PROBE_PAGE_INDEX) & isnotnull("answer_id"),
                    zeroifnull("total_count"),
                )
            ).alias("announced"),
            collect_list(
                when(_uses_page_numbers() & ~col("is_last"), page_index)
            ).alias("continued"),
        )
        # `continued` has at most MAX_PAGES entries.
        last_page_index = array_min(
            array_except(sequence(lit(0), size("continued")), "continued")
        )
        pages_needed = (
            when(isnull("query_year"), 0)
            .when(_uses_page_numbers(), least(last_page_index + 1, lit(MAX_PAGES)))
            .when(announced > 0, ceil(announced / _page_size()))
            .otherwise(0)
        )
        return run_years.select(
            *RUN_YEAR_KEY, "announced", pages_needed.alias("pages_needed")
        )

    @cached_property
    def progress(self) -> DataFrame:
        """`years` plus `pages_answered`, the `received` record count (if enabled), `is_failed` and `is_capped`."""
        is_received = _is_needed_page() & isnotnull("answer_id")
        is_probe_missing = (
            isnotnull("query_year") & ~_uses_page_numbers() & isnull("announced")
        )
        return (
            lookup_join(self.requests, self.years, RUN_YEAR_KEY)
            .groupBy(*RUN_YEAR_KEY, "announced", "pages_needed")
            .agg(
                count_if(is_received).alias("pages_answered"),
                zeroifnull(sum_where(is_received, "record_count")).alias("received"),
            )
            .withColumn(
                "is_failed",
                (col("pages_answered") < col("pages_needed")) | is_probe_missing,
            )
            .withColumn(
                "is_capped", _uses_page_numbers() & (col("pages_needed") == MAX_PAGES)
            )
        )

    def answers(self, run_years: DataFrame) -> DataFrame:
        """Return the accepted `response_id` for each required page in `run_years`, along with that year's columns."""
        return (
            lookup_join(self.requests, run_years, RUN_YEAR_KEY)
            .filter(_is_needed_page())
            .select(
                *run_years.columns,
                "page_index",
                _page_ref(),
                col("answer_id").alias("response_id"),
            )
        )

    def needed_attempts(self, responses: DataFrame) -> DataFrame:
        """Filter a subset of the log to attempts for required requests, excluding those after the accepted response."""
        is_required = (col("page_index") == PROBE_PAGE_INDEX) | _is_needed_page()
        requests = lookup_join(
            self.requests.select(*RUN_YEAR_KEY, "page_index", "answer_id"),
            self.years,
            RUN_YEAR_KEY,
        )
        attempts = responses.withColumn("page_index", _page_index()).join(
            requests, [*RUN_YEAR_KEY, "page_index"]
        )
        is_redundant = (col("response_id") > col("answer_id")).eqNullSafe(True)
        return attempts.filter(is_required & ~is_redundant).select(responses.columns)

    def completeness(self) -> DataFrame:
        """Compare expected and received record counts per run and year, and assign a `status`."""
        count_diff = try_subtract("received", "announced")
        status = (
            when(col("is_failed"), "failed")
            .when(col("is_capped"), "capped")
            .when(count_diff < 0, "short")
            .when(count_diff > 0, "over")
            .otherwise("complete")
        )
        return (
            self.progress.filter("query_year IS NOT NULL")
            .withColumn("status", status)
            .drop("is_failed", "is_capped")
        )

    def missing_requests(self) -> DataFrame:
        """Return required requests with no accepted response, including those never attempted."""
        first_index = when(_uses_page_numbers(), 0).otherwise(PROBE_PAGE_INDEX)
        last_index = col("pages_needed") - 1
        block = col("block")
        # Split page ranges into blocks first, so that no single task explodes every page of a very large year.
        required_requests = (
            self.years.filter("query_year IS NOT NULL")
            .withColumn(
                "block",
                explode(sequence(first_index, last_index, lit(_PAGES_PER_BLOCK))),
            )
            .repartition(
                self.requests.sparkSession.sparkContext.defaultParallelism,
                *RUN_YEAR_KEY,
                "block",
            )
            .withColumn(
                "page_index",
                explode(
                    sequence(block, least(block + _PAGES_PER_BLOCK - 1, last_index))
                ),
            )
        )
        return (
            required_requests.join(self.requests, [*RUN_YEAR_KEY, "page_index"], "left")
            .filter("answer_id IS NULL")
            .select(
                *RUN_YEAR_KEY,
                when(col("page_index") == PROBE_PAGE_INDEX, "probe")
                .otherwise("page")
                .alias("request_kind"),
                _page_ref(),
                zeroifnull("attempts").alias("attempts"),
                "last_status",
            )
        )


def _summarise_requests(responses: DataFrame, count_records: bool) -> DataFrame:
    """Return one row per request with its accepted response's metadata. Requests no run needs have a null `page_index`."""
    schema_fields = ["total_count: bigint", "paging: struct<isLast: boolean>"]
    if count_records:
        schema_fields += sorted(
            {f"{dataset.records_key}: array<string>" for dataset in DATASETS}
        )

    def record_count(payload: Column) -> Column:
        return (
            array_size(per_source(lambda dataset: payload[dataset.records_key]))
            if count_records
            else lit(0)
        )

    def has_required_fields(payload: Column) -> Column:
        return (
            isnotnull(payload.total_count) | isnotnull(payload.paging.isLast)
        ) & isnotnull(record_count(payload))

    year = col("query_year")
    first_year = per_source(lambda dataset: dataset.first_year)
    attempts = (
        repartition_for_parsing(responses, "response_id")
        .withColumn(
            "query_year", when(year.between(first_year, F.year("run_date")), year)
        )
        .withColumn("page_index", _page_index())
    )
    body = when((col("http_status") == 200) & isnotnull("page_index"), col("body"))
    valid_response_id = when(isnotnull("answer"), col("response_id"))
    return (
        with_parsed_json(
            attempts,
            "answer",
            body,
            f"struct<{', '.join(schema_fields)}>",
            has_required_fields,
        )
        .groupBy(*RUN_YEAR_KEY, "page_index")
        .agg(
            count("*").alias("attempts"),
            max_by("http_status", "response_id").alias("last_status"),
            F.min(valid_response_id).alias("answer_id"),
            min_by("answer.total_count", valid_response_id).alias("total_count"),
            min_by("answer.paging.isLast", valid_response_id).alias("is_last"),
            min_by(record_count(col("answer")), valid_response_id).alias(
                "record_count"
            ),
        )
    )


def _uses_page_numbers() -> Column:
    return col("source_name").isin(
        [
            dataset.name
            for dataset in DATASETS
            if dataset.paging is PaginationMode.NUMBERED
        ]
    )


def _is_needed_page() -> Column:
    return col("page_index").between(0, col("pages_needed") - 1)


def _page_size() -> Column:
    return per_source(lambda dataset: dataset.page_size)


def _page_index() -> Column:
    limit = col("page_limit")
    offset = col("page_offset")
    page_number = col("page_number")
    page_size = _page_size()
    return (
        when(isnull("query_year"), None)
        .when(
            _uses_page_numbers(),
            when(page_number.between(1, MAX_PAGES), page_number - 1),
        )
        .when((limit == 1) & (offset == 0), PROBE_PAGE_INDEX)
        .when(
            (limit == page_size) & (offset >= 0) & (offset % page_size == 0),
            (offset / page_size).cast("int"),
        )
    )


def _page_ref() -> Column:
    """Return the service's page identifier: a one-based page number or the offset of the page's first record."""
    page_index = col("page_index")
    offset = greatest(page_index, lit(0)) * _page_size()
    return (
        when(_uses_page_numbers(), page_index + 1)
        .otherwise(offset)
        .cast("int")
        .alias("page_ref")
    )
