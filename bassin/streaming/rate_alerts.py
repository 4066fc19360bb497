"""One alert per territory and month, raised by the first record whose rate exceeds a threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, now, year
from pyspark.sql.streaming import StreamingQuery

from bassin.functions.periods import to_utc_ntz
from bassin.models.intermediate import CLAIMANT_RATE
from bassin.operators.joins import salted_lookup_join
from bassin.storage.table import KeyedTable, Table
from bassin.storage.warehouse import LIVE, Warehouse
from bassin.streaming import runner
from bassin.streaming.arrivals import extract_claimant_counts
from bassin.vocabulary import ALERT_THRESHOLD

_KEY = ["code_departement", "annee_mois"]
_KEY_SCHEMA = "code_departement string, annee_mois date"


def table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of cumulative breaches per territory and month. A later, lower rate does not retract a breach."""
    schema = f"{_KEY_SCHEMA}, breaches bigint, peak_rate double, first_snapshot date, last_snapshot date"
    return KeyedTable(warehouse.table(LIVE, "rate_breaches", schema), _KEY)


def alert_log(warehouse: Warehouse) -> Table:
    """Return the alert log, which has one row per territory and month, appended on its first breach."""
    return warehouse.table(
        LIVE, "rate_alert_log", f"{_KEY_SCHEMA}, rate double, raised_at timestamp_ntz"
    )


def start(
    raw_df: DataFrame,
    working_age_df: DataFrame,
    warehouse: Warehouse,
    threshold: float = ALERT_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Start the stream. The population is saved on the first run and reused, so rates stay consistent across restarts."""
    breach_table = table(warehouse)
    alert_table = alert_log(warehouse)
    population_table = warehouse.table(LIVE, "rate_alert_population")
    if not population_table.exists():
        population_table.replace(working_age_df)
    claimants_df = extract_claimant_counts(raw_df).withColumn(
        "annee", year("annee_mois")
    )
    updates_df = (
        salted_lookup_join(
            claimants_df,
            population_table.read(),
            ["code_departement", "annee"],
            salt_from="record_id",
        )
        .withColumn("rate", expr(CLAIMANT_RATE))
        .filter(col("rate") > threshold)
        .groupBy(*_KEY)
        .agg(
            count("*").alias("breaches"),
            F.max("rate").alias("peak_rate"),
            F.min("snapshot_date").alias("first_snapshot"),
            F.max("snapshot_date").alias("last_snapshot"),
        )
    )

    def publish_alerts(batch_df: DataFrame, batch_id: int) -> None:
        new_breaches_df = breach_table.upsert(batch_df, batch_id).join(
            alert_table.read(), _KEY, "left_anti"
        )
        alerts_df = new_breaches_df.select(
            *_KEY, col("peak_rate").alias("rate"), to_utc_ntz(now()).alias("raised_at")
        )
        alert_table.append_batch(alerts_df, batch_id)

    return runner.start(
        updates_df, publish_alerts, warehouse.stream_checkpoint("rate_alerts"), every
    )
