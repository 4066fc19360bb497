"""A common interface to the paginated APIs, backed by either recorded responses or live requests."""

import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema

from bassin.datasets import DATASETS, Dataset, PaginationMode, get_dataset
from bassin.operators.frames import union_all
from bassin.sources.paging import (
    MAX_PAGES,
    RUN_KEY,
    RUN_YEAR_KEY,
    ResponseLogState,
    offset_response_ids,
)
from bassin.sources.tables import RESPONSE_SCHEMA, read_table
from bassin.storage.table import Commit, Table


@dataclass(frozen=True)
class Scope:
    """Filters that define what to ingest. An unset filter matches all available data."""

    datasets: Sequence[Dataset] = DATASETS
    zones: Sequence[str] | None = None
    run_date: date | None = None
    first_year: int | None = None
    last_year: int | None = None

    def on(self, run_date: date) -> "Scope":
        return replace(self, run_date=run_date)

    def select(self, responses: DataFrame) -> DataFrame:
        df = responses.where(
            col("source_name").isin([dataset.name for dataset in self.datasets])
        )
        if self.zones is not None:
            df = df.where(col("zone_code").isin(list(self.zones)))
        if self.run_date is not None:
            df = df.where(col("run_date") == self.run_date)
        if self.first_year is not None:
            df = df.where(col("query_year") >= self.first_year)
        if self.last_year is not None:
            df = df.where(col("query_year") <= self.last_year)
        return df


class Service(Protocol):
    def runs(self, scope: Scope) -> DataFrame:
        """Return the runs in scope without making any requests."""

    def responses(self, scope: Scope) -> DataFrame:
        """Return the responses for the runs in scope, one row per request attempt."""

    def missing_answers(self, known_responses: DataFrame) -> DataFrame:
        """Fetch only the responses missing from the runs in `known_responses`, including any follow-up pages.

        A row without an attempt is a placeholder for a year that the run must cover.
        """


class RecordedService:
    """Replays responses from a recorded log. Scope filters are pushed down to the log scan."""

    def __init__(self, log: DataFrame):
        self._log = log

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, table_name: str = "api_responses"
    ) -> "RecordedService":
        return cls(read_table(spark, data_dir, table_name))

    def runs(self, scope: Scope) -> DataFrame:
        return self.responses(scope).select(*RUN_KEY).distinct()

    def responses(self, scope: Scope) -> DataFrame:
        return scope.select(self._log)

    def missing_answers(self, known_responses: DataFrame) -> DataFrame:
        recorded = self._log.join(
            known_responses.select(*RUN_KEY).distinct(), list(RUN_KEY), "left_semi"
        )
        renumbered = offset_response_ids(
            recorded.withColumn("own_id", col("response_id")), lit(2**31)
        )
        needed = ResponseLogState(
            known_responses.unionByName(renumbered.drop("own_id"))
        ).needed_attempts(renumbered)
        attempts = needed.drop("response_id").withColumnRenamed("own_id", "response_id")
        missing_years = recorded.select(*RUN_YEAR_KEY).subtract(
            known_responses.select(*RUN_YEAR_KEY).distinct()
        )
        return attempts.unionByName(missing_years, allowMissingColumns=True)


@dataclass(frozen=True)
class Request:
    source_name: str
    zone_code: str
    run_date: date
    query_year: int
    page_limit: int
    page_offset: int | None = None
    page_number: int | None = None


# Returns the HTTP status and body, or (None, None) on timeout.
Fetch = Callable[[Request], tuple[int | None, str | None]]


def make_url_fetcher(
    templates: Mapping[str, str], timeout_seconds: float = 30
) -> Fetch:
    """Build a fetcher from per-source URL templates, which can use any `Request` field as a `{placeholder}`."""

    def fetch(request: Request) -> tuple[int | None, str | None]:
        fields = {
            name: quote(str(value), safe="") for name, value in vars(request).items()
        }
        try:
            with urlopen(
                templates[request.source_name].format(**fields), timeout=timeout_seconds
            ) as response:
                return response.status or 200, response.read().decode()
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException, UnicodeDecodeError):
            return None, None

    return fetch


class LiveService:
    """Calls `fetch` from `connections` parallel tasks and appends every attempt to the log table at `log_location`.

    Requests with a successful response in the log are skipped, so an interrupted run resumes where it left off.
    """

    def __init__(
        self,
        spark: SparkSession,
        fetch: Fetch,
        log_location: str,
        connections: int = 8,
        retry_waits: Sequence[float] = (1, 2),
    ):
        self._spark = spark
        self._client = _Client(fetch, tuple(retry_waits))
        self._log = Table(spark, log_location, RESPONSE_SCHEMA)
        self._connections = connections

    def runs(self, scope: Scope) -> DataFrame:
        return self._years(scope).select(*RUN_KEY).distinct()

    def responses(self, scope: Scope) -> DataFrame:
        self.missing_answers(
            scope.select(self._log.read()).unionByName(
                self._years(scope), allowMissingColumns=True
            )
        )
        return scope.select(self._log.read())

    def missing_answers(self, known_responses: DataFrame) -> DataFrame:
        commits = []
        for request_kind in ("probe", "page"):
            missing_requests = ResponseLogState(
                known_responses.unionByName(self._log.read(commits))
            ).missing_requests()
            commits.append(
                self._request(
                    missing_requests.where(col("request_kind") == request_kind)
                )
            )
        return self._log.read(commits)

    def _years(self, scope: Scope) -> DataFrame:
        if scope.zones is None or scope.run_date is None:
            raise ValueError("a live collection needs its zones and its run date")
        zones = self._spark.createDataFrame(
            pa.table({"zone_code": pa.array(scope.zones, pa.string())})
        )
        last_year = min(scope.last_year or scope.run_date.year, scope.run_date.year)

        def build_run_years(dataset: Dataset) -> DataFrame:
            years = list(
                range(max(scope.first_year or 0, dataset.first_year), last_year + 1)
            )
            return zones.select(
                lit(dataset.name).alias("source_name"),
                "zone_code",
                lit(scope.run_date).alias("run_date"),
                explode(lit(years).cast("array<int>")).alias("query_year"),
            )

        return union_all(map(build_run_years, scope.datasets))

    def _request(self, requests: DataFrame) -> Commit:
        log, client = self._log.read(), self._client
        schema = log.drop("response_id").schema
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    for attempt in client.attempts(_build_request(row)):
                        yield pa.RecordBatch.from_pylist([attempt], arrow_schema)

        first_id = log.selectExpr("coalesce(max(response_id) + 1, 0)").first()[0]
        responses = requests.repartition(self._connections).mapInArrow(
            fetch_partition, schema
        )
        return self._log.append(
            responses.selectExpr(
                f"{first_id} + monotonically_increasing_id() AS response_id", "*"
            )
        )


@dataclass(frozen=True)
class _Client:
    fetch: Fetch
    retry_waits: tuple[float, ...]

    def attempts(self, request: Request) -> Iterator[dict]:
        """Send a request with retries, follow any page-number pagination, and yield every attempt."""
        while True:
            for attempt, delay in enumerate((0, *self.retry_waits), start=1):
                time.sleep(delay)
                status, body = self.fetch(request)
                fetched_at = datetime.now(UTC).replace(tzinfo=None)
                yield dict(
                    vars(request),
                    attempt=attempt,
                    http_status=status,
                    fetched_at=fetched_at,
                    body=body,
                )
                if (payload := _parse_response(status, body)) is not None:
                    break
            if request.page_number in (None, MAX_PAGES) or not _has_next_page(payload):
                return
            request = replace(request, page_number=request.page_number + 1)


def _build_request(row: dict) -> Request:
    dataset = get_dataset(row["source_name"])
    run_year_key = (dataset.name, row["zone_code"], row["run_date"], row["query_year"])
    if dataset.paging is PaginationMode.NUMBERED:
        return Request(*run_year_key, dataset.page_size, page_number=row["page_ref"])
    return Request(
        *run_year_key,
        1 if row["request_kind"] == "probe" else dataset.page_size,
        row["page_ref"],
    )


def _parse_response(status: int | None, body: str | None) -> dict | None:
    try:
        payload = json.loads(body or "") if status == 200 else None
    except ValueError:
        return None
    return payload if isinstance(payload, dict) else None


def _has_next_page(payload: dict | None) -> bool:
    paging = (payload or {}).get("paging")
    return isinstance(paging, dict) and paging.get("isLast") is False
