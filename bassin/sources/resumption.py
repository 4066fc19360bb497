"""Resume failed runs by fetching only their missing requests and landing the runs that become complete."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from bassin.sources.collection import CollectionResult, land_runs
from bassin.sources.landing import Landing
from bassin.sources.paging import RUN_KEY, ResponseLogState, offset_response_ids
from bassin.sources.services import Service
from bassin.sources.tables import RESPONSE_SCHEMA
from bassin.storage.scratch import checkpoint
from bassin.storage.table import Table


def resume_failed_runs(
    responses: DataFrame, service: Service, landing: Landing
) -> CollectionResult:
    """Fetch missing requests from `service` for the failed runs in `responses`. Accepted responses are never replaced.

    All new responses are persisted in the landing folder, so the next resume continues from them. The report has,
    per run, the `requests_fetched` by this call, the `record_count` landed and the remaining `requests_lacking`.
    """
    resume_log = Table(
        landing.spark,
        f"{landing.location}/resumed_traffic",
        f"{RESPONSE_SCHEMA}, resumption int",
    )
    failed_runs = checkpoint(
        ResponseLogState(responses)
        .progress.filter("is_failed")
        .select(*RUN_KEY)
        .distinct()
    )
    original_responses = offset_response_ids(
        responses.join(failed_runs, list(RUN_KEY), "left_semi"), lit(0)
    )

    def read_all_responses() -> DataFrame:
        resumed_responses = offset_response_ids(
            resume_log.read(), col("resumption")
        ).join(failed_runs, list(RUN_KEY), "left_semi")
        return original_responses.unionByName(resumed_responses.drop("resumption"))

    new_responses = service.missing_answers(read_all_responses()).withColumn(
        "resumption", lit(resume_log.next_version() + 1)
    )
    new_responses = resume_log.read([resume_log.append(new_responses)]).filter(
        "attempt IS NOT NULL"
    )
    fetched_requests = new_responses.select(
        *RUN_KEY, "query_year", "page_limit", "page_offset", "page_number"
    ).distinct()

    responses = read_all_responses()
    log_state = ResponseLogState(responses)
    result = land_runs(responses, log_state, landing, is_late=True)
    report = (
        result.report.join(
            _count_per_run(fetched_requests, "requests_fetched"), list(RUN_KEY), "left"
        )
        .join(
            _count_per_run(log_state.missing_requests(), "requests_lacking"),
            list(RUN_KEY),
            "left",
        )
        .fillna({"requests_fetched": 0, "requests_lacking": 0})
    )
    return CollectionResult(
        landing.resume_reports.read([landing.resume_reports.append(report)]),
        result.pages,
    )


def _count_per_run(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(*RUN_KEY).agg(count("*").alias(count_col))
