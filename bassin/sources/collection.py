"""Collect runs from a service into the landing folder."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    flatten,
    floor,
    posexplode,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from bassin.datasets import DATASETS, Dataset, per_source
from bassin.functions.json_text import (
    serialize_elements,
    quote_decimals,
    numbers_restored,
    with_parsed_json,
    drop_json_keys,
)
from bassin.functions.plain_json import extract_member_records
from bassin.operators.frames import with_column_once
from bassin.operators.joins import broadcast_if_small
from bassin.operators.parallelism import repartition_for_parsing
from bassin.sources.landing import Landing
from bassin.sources.paging import (
    MAX_PAGES,
    RUN_KEY,
    RUN_YEAR_KEY,
    ZONE_KEY,
    ResponseLogState,
)
from bassin.sources.services import Scope, Service
from bassin.storage.scratch import checkpoint, materialize_large_rows

log = logging.getLogger(__name__)

# Limits the size of a landed file, and therefore the work and memory of the task that writes or reads it.
PAGES_PER_FILE = 200

_WARNINGS = {
    "failed_years": "%s: the run of %s failed in %d zones, where requests for %s went unanswered; see %s",
    "capped_years": f"%s: the run of %s may be incomplete in %d zones, where %s reached {MAX_PAGES} pages; see %s",
}


@dataclass(frozen=True)
class CollectionResult:
    """`report` has one row per run; `pages` holds the `records` of each page of the complete runs."""

    report: DataFrame
    pages: DataFrame

    def records(self) -> DataFrame:
        """Return one row per collected record, with its page and its JSON text as `raw_data`."""
        page_cols = [*RUN_YEAR_KEY, "page_ref", "response_id"]
        exploded = self.pages.select(
            *page_cols, posexplode("records").alias("position", "raw_data")
        )
        return exploded.withColumn("item_number", col("position") + 1).drop("position")


def collect(
    service: Service,
    scope: Scope,
    landing: Landing,
    newest_complete_only: bool = False,
    pages_per_file: int = PAGES_PER_FILE,
) -> CollectionResult:
    """Archive the current snapshots, fetch the runs in scope, and land each complete run.

    A run with a missing page lands nothing, because partial history would be mistaken for full history. With
    `newest_complete_only`, only the latest complete run of each zone is replayed.
    """
    if not newest_complete_only:
        landing.archive_current(service.runs(scope))
    responses = service.responses(scope)
    return land_runs(
        responses,
        ResponseLogState(responses),
        landing,
        scope.datasets,
        newest_complete_only,
        pages_per_file,
    )


def land_runs(
    responses: DataFrame,
    log_state: ResponseLogState,
    landing: Landing,
    datasets: Sequence[Dataset] = DATASETS,
    newest_complete_only: bool = False,
    pages_per_file: int = PAGES_PER_FILE,
    is_late: bool = False,
) -> CollectionResult:
    """Land the runs in `responses` that `log_state` marks as complete, and report on all runs."""
    run_years = checkpoint(_select_years_to_replay(log_state, newest_complete_only))
    pages = materialize_large_rows(
        _extract_pages(
            responses, log_state.answers(run_years.filter("is_complete")), datasets
        )
    )
    runs = run_years.groupBy(*RUN_KEY, "is_complete").agg(
        _collect_flagged_years("is_failed").alias("failed_years"),
        _collect_flagged_years("is_capped").alias("capped_years"),
    )
    report = landing.land(
        runs,
        pages.withColumn("part", floor(col("page_order") / pages_per_file)),
        is_late,
    )
    _log_run_warnings(report, landing.reports.location)
    return CollectionResult(report, pages)


def _select_years_to_replay(
    log_state: ResponseLogState, newest_complete_only: bool
) -> DataFrame:
    run_window = Window.partitionBy(*RUN_KEY)
    later_years_window = run_window.orderBy(desc("query_year")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    run_years = log_state.progress.withColumns(
        {
            "is_complete": ~bool_or("is_failed").over(run_window),
            "pages_before": zeroifnull(
                F.sum("pages_answered").over(later_years_window)
            ),
        }
    )
    if not newest_complete_only:
        return run_years
    latest_complete_date = F.max(when(col("is_complete"), col("run_date"))).over(
        Window.partitionBy(*ZONE_KEY)
    )
    return run_years.withColumn("newest", latest_complete_date).filter(
        "run_date = newest"
    )


def _collect_flagged_years(flag_col: str) -> Column:
    return sort_array(collect_list(when(col(flag_col), col("query_year"))))


def _extract_pages(
    responses: DataFrame, accepted_responses: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    """Extract the records of each accepted response, numbering pages within each run from the latest year back."""
    page_positions = accepted_responses.select(
        "response_id", "page_ref", expr("pages_before + page_index").alias("page_order")
    )
    bodies = repartition_for_parsing(responses, "response_id").join(
        broadcast_if_small(checkpoint(page_positions)), "response_id"
    )
    fields_ddl = ", ".join(
        sorted({f"{dataset.records_key}: array<string>" for dataset in datasets})
    )
    records = coalesce(per_source(_extract_page_records, datasets), array())
    records = coalesce("plain_records", transform(records, numbers_restored))
    page_cols = [*RUN_YEAR_KEY, "page_ref", "page_order", "response_id"]
    bodies = with_column_once(
        _split_plain_pages(bodies.select(*page_cols, "body"), datasets),
        "text",
        quote_decimals("body"),
    )
    return with_parsed_json(bodies, "answer", "text", f"struct<{fields_ddl}>").select(
        *page_cols, records.alias("records")
    )


def _split_plain_pages(bodies: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Extract `plain_records` and null out `body`, except for responses that require full JSON parsing."""
    layouts = {
        dataset.name: (dataset.records_key, dataset.dropped_keys)
        for dataset in datasets
    }

    def split_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = zip(
                batch["source_name"].to_pylist(),
                batch["body"].cast(pa.large_binary()).to_pylist(),
            )
            extracted = [
                (
                    extract_member_records(body, *layouts[name])
                    if body and name in layouts
                    else None
                )
                for name, body in pages
            ]
            records = pa.array(extracted, pa.list_(pa.binary())).cast(
                pa.list_(batch["body"].type)
            )
            unparsed_bodies = pc.if_else(records.is_null(), batch["body"], None)
            yield batch.drop_columns("body").append_column(
                "body", unparsed_bodies
            ).append_column("plain_records", records)

    return bodies.mapInArrow(
        split_bodies,
        ", ".join([*map(" ".join, bodies.dtypes), "plain_records array<string>"]),
    )


def _extract_page_records(dataset: Dataset) -> Column:
    records = serialize_elements(
        col("answer")[dataset.records_key], col("text"), dataset.records_key
    )
    if not dataset.dropped_keys:
        return records
    return transform(
        records, lambda record: drop_json_keys(record, dataset.dropped_keys)
    )


def _log_run_warnings(report: DataFrame, reports_location: str) -> None:
    """Log the number of runs that failed or hit the page limit, per source and run date. The report lists the zones."""
    problems = report.unpivot(
        ["source_name", "run_date"], list(_WARNINGS), "problem", "years"
    ).filter("size(years) > 0")
    affected_years = sort_array(array_distinct(flatten(collect_set("years"))))
    totals = problems.groupBy("source_name", "run_date", "problem").agg(
        count("*"), affected_years
    )
    for source, run_date, problem, n_zones, years in sorted(totals.collect()):
        log.warning(
            _WARNINGS[problem], source, run_date, n_zones, years, reports_location
        )
