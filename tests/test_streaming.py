"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from bassin.catalogue import get_package_jobs
from bassin.datasets import DATASETS
from bassin.ingestion.jobs import ingest_backfill
from bassin.ingestion.raw_store import RawStore
from bassin.storage.table import Table
from bassin.storage.warehouse import Warehouse
from bassin.streaming import jobs, rate_alerts, runner
from tests.support import (
    DECEMBER,
    JANUARY,
    InputTables,
    assert_matches_sql,
    benefit,
    census,
    offer,
    rows,
    stopping_at,
)

STREAMING_JOBS = get_package_jobs("streaming")


def copy_input_batch(source_dir: str, inputs: InputTables, batch_index: int) -> None:
    """Copy a random third of the monthly records. Batch 0 includes the full census because alerts pin it at startup."""
    for dataset in DATASETS:
        records = [
            tuple(row.values())
            for row in pq.read_table(
                f"{source_dir}/{dataset.raw_table}.parquet"
            ).to_pylist()
        ]
        Random(0).shuffle(records)
        if dataset.frequency == "monthly":
            inputs.add(dataset.raw_table, records[batch_index::3])
        elif batch_index == 0:
            inputs.add(dataset.raw_table, records)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_result_with_out_of_order_input_and_replay(
    spark, awkward, inputs, warehouse, monkeypatch, name
):
    original_start = runner.start

    def start_with_failure_before_checkpoint(stream_df, write_batch, *options):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("stopped for the test")

        return original_start(stream_df, write_then_fail, *options)

    copy_input_batch(awkward, inputs, 0)
    STREAMING_JOBS[name](spark, inputs.dir, warehouse)
    copy_input_batch(awkward, inputs, 1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(runner, "start", start_with_failure_before_checkpoint)
        STREAMING_JOBS[name](spark, inputs.dir, warehouse)
    copy_input_batch(awkward, inputs, 2)
    assert_matches_sql(
        STREAMING_JOBS[name](spark, inputs.dir, warehouse), awkward, name
    )


def test_micro_batch_reads_and_writes_only_affected_partitions(
    spark, inputs, warehouse
):
    inputs.raw("offers", *(offer(str(code)) for code in range(30)))
    inputs.raw("offers", offer("0"), snapshot=DECEMBER)
    jobs.stream_offer_totals(spark, inputs.dir, warehouse)
    for file in Path(warehouse).glob(
        f"LIVE/counted_offer_records/*/*={JANUARY}_*/*.parquet"
    ):
        file.write_text("spoilt for the test, so that reading it would fail")
    inputs.raw("offers", offer("0"), offer("0", offers=5), snapshot=DECEMBER)
    totals = rows(
        jobs.stream_offer_totals(spark, inputs.dir, warehouse),
        "snapshot_date",
        "record_count",
        "nb_offres",
    )
    assert totals == [(DECEMBER, 2, 15)] + [(JANUARY, 1, 10)] * 30
    assert len(list(Path(warehouse).glob("LIVE/*/v00000001-*/part_of*"))) == 2


def test_claimants_and_offers_are_joined_in_rocksdb_state_store(
    spark, inputs, warehouse
):
    inputs.raw("benefits", benefit(claimants=7), benefit(), benefit("alone"))
    inputs.raw("offers", offer(), offer(offers=30))
    result_df = jobs.stream_claimants_per_offer(spark, inputs.dir, warehouse)
    assert rows(result_df, "nb_alloc", "nb_offres", "claimants_per_offer") == [
        (100, None, None),
        (100, 40, 2.5),
    ]
    assert (
        "RocksDBStateStoreProvider"
        in Path(warehouse, "checkpoints/claimants_per_offer/offsets/0").read_text()
    )


def test_late_arriving_snapshot_does_not_overwrite_newer_data(spark, inputs):
    inputs.raw("benefits", benefit(month="2024-03", claimants=100))
    inputs.raw(
        "benefits",
        benefit(month="2024-03", claimants=1),
        benefit(claimants=80),
        snapshot=DECEMBER,
    )
    actual = rows(jobs.stream_latest_benefits(spark, inputs.dir))
    assert actual == [("001", date(2024, 3, 1), JANUARY, 100, date(2024, 1, 1), 80, 25)]


def test_alert_is_logged_once_on_first_breach(spark, inputs, warehouse):
    inputs.raw("population", census())
    inputs.raw(
        "benefits", benefit(claimants=130), benefit(month="2024-02", claimants=120)
    )
    with stopping_at(Table, "append_batch"):
        jobs.stream_rate_alerts(spark, inputs.dir, warehouse)
    inputs.raw(
        "benefits",
        benefit(claimants=150),
        benefit(claimants=10),
        benefit(month="2024-02", claimants=121),
    )
    assert rows(
        jobs.stream_rate_alerts(spark, inputs.dir, warehouse), "breaches", "peak_rate"
    ) == [(1, 12.1), (2, 15)]
    assert rows(rate_alerts.alert_log(Warehouse(spark, warehouse)).read(), "rate") == [
        (12.1,),
        (13,),
    ]


def test_load_windows_are_independent_of_session_time_zone(spark, inputs, settings):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    for source, hours in [
        ("offers", 2.99),
        ("offers", 3),
        ("population", 25.99),
        ("population", 26),
    ]:
        inputs.raw(source, {}, hours_late=hours)
    windows_df = jobs.stream_load_windows(spark, inputs.dir)
    late_per_hour = [
        (start.hour, late_count)
        for start, late_count in rows(windows_df, "window_start", "missed_build")
    ]
    assert late_per_hour == [(2, 0), (3, 1), (1, 0), (2, 1)]


def test_stream_picks_up_newly_ingested_raw_records(spark, inputs, warehouse):
    data_dir = RawStore(Warehouse(spark, warehouse)).data_dir
    assert jobs.stream_offer_totals(spark, data_dir, warehouse).isEmpty()
    for name, expected_total in (("a", 10), ("b", 20)):
        inputs.file(
            f"raw/offers/current/{name}.json",
            [offer(qualification=name), offer(qualification="a")],
        )
        ingest_backfill(spark, inputs.dir, warehouse)
        assert rows(
            jobs.stream_offer_totals(spark, data_dir, warehouse), "nb_offres"
        ) == [(expected_total,)]
