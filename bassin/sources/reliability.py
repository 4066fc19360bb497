"""Service reliability metrics: request outcomes and failures recovered by retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from bassin.functions.json_text import is_object
from bassin.operators.parallelism import repartition_for_parsing
from bassin.sources.paging import RUN_YEAR_KEY

_REQUEST_KEY = (*RUN_YEAR_KEY, "page_limit", "page_offset", "page_number")


def summarise_reliability(responses: DataFrame) -> DataFrame:
    """Count requests by outcome and failed attempts by cause, per source and run date."""
    status = col("http_status")
    is_valid_response = col("is_answer")
    has_valid_response = col("is_answered")
    failure_conditions = {
        "timeouts": status.isNull(),
        "http_errors": status != 200,
        "unreadable_bodies": (status == 200) & ~is_valid_response,
    }
    return (
        repartition_for_parsing(responses, "response_id")
        .withColumn("is_answer", status.eqNullSafe(200) & is_object("body"))
        .groupBy(*_REQUEST_KEY)
        .agg(
            bool_or(is_valid_response).alias("is_answered"),
            bool_or(is_valid_response & (col("attempt") == 1)).alias("is_prompt"),
            *(
                count_if(condition).alias(cause)
                for cause, condition in failure_conditions.items()
            ),
        )
        .groupBy("source_name", "run_date")
        .agg(
            count("*").alias("requests"),
            count_if("is_prompt").alias("answered_at_once"),
            count_if(has_valid_response & ~col("is_prompt")).alias("answered_on_retry"),
            count_if(~has_valid_response).alias("unanswered"),
            *(F.sum(cause).alias(cause) for cause in failure_conditions),
        )
    )
