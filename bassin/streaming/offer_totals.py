"""Running totals of collected offers, deduplicated so that redelivered records count once.

Retaining every record indefinitely would overload the executors' state store, and a streaming
`dropDuplicates` shuffles all copies of a record to one task. Record digests are therefore stored in a Parquet
deduplication table. It is partitioned like the totals, by snapshot and a hash bucket of the territory. Each
micro-batch reads and overwrites only the affected partitions, which keeps them compact and makes replays idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, pmod, sha2, unhex, xxhash64
from pyspark.sql.streaming import StreamingQuery

from bassin.storage.partitioned import PartitionedTable
from bassin.storage.scratch import checkpoint
from bassin.storage.warehouse import LIVE, Warehouse
from bassin.streaming import runner
from bassin.streaming.arrivals import collected_offers

# Hash buckets per snapshot. Like the partition count of a stateful stream, this is fixed on the first run.
NUM_BUCKETS = 16

_KEY = ["snapshot_date", "code_departement", "date"]
_KEY_SCHEMA = "snapshot_date date, code_departement string, date date"


def table(warehouse: Warehouse, num_buckets: int = NUM_BUCKETS) -> PartitionedTable:
    totals_table = warehouse.table(
        LIVE, "offer_totals", f"{_KEY_SCHEMA}, record_count bigint, nb_offres bigint"
    )
    return PartitionedTable(
        totals_table, f"part_of_{num_buckets}", _partition_value(num_buckets)
    )


def start(
    raw_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    num_buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Start the stream. Changing `num_buckets` reprocesses all input into new partitions alongside the old ones."""
    totals_table = table(warehouse, num_buckets)
    records_table = warehouse.table(
        LIVE, "counted_offer_records", f"{_KEY_SCHEMA}, nb_offres bigint, digest binary"
    )
    dedup_table = PartitionedTable(records_table, totals_table.name, totals_table.value)
    digest = unhex(sha2("raw_data", 256))
    records_df = collected_offers(raw_df, "raw_data").select(
        *_KEY, "nb_offres", digest.alias("digest")
    )

    def update_totals(batch_df: DataFrame, _: int) -> None:
        incoming_df = checkpoint(batch_df)
        affected_partitions = [
            partition
            for (partition,) in incoming_df.select(totals_table.value)
            .distinct()
            .collect()
        ]
        dedup_table.replace(
            dedup_table.read(affected_partitions).unionByName(incoming_df).distinct(),
            affected_partitions,
        )
        aggregations = count("*").alias("record_count"), F.sum("nb_offres").alias(
            "nb_offres"
        )
        totals_table.replace(
            dedup_table.read(affected_partitions).groupBy(*_KEY).agg(*aggregations),
            affected_partitions,
        )

    return runner.start(
        records_df,
        update_totals,
        warehouse.stream_checkpoint(f"offer_totals_{num_buckets}"),
        every,
    )


def _partition_value(num_buckets: int) -> Column:
    return concat_ws(
        "_", "snapshot_date", pmod(xxhash64("code_departement"), lit(num_buckets))
    )
