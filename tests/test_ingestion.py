"""Tests for ingesting files from the landing zone. Corrupt files are synthetic."""

import gzip
import io
import json
import os
import time
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from bassin.datasets import OFFERS
from bassin.ingestion import jobs, raw_store
from bassin.ingestion.landed import FileFolder, FileTable
from bassin.ingestion.layouts import OffersByYear
from bassin.ingestion.pieces import compute_splits
from bassin.ingestion.raw_store import RawStore
from bassin.ingestion.streams import start_polling_stream, ingest_new_files
from bassin.models.jobs import stg_offers, stg_population
from bassin.operators.frames import create_small_dataframe
from bassin.sources.jobs import collect_offers
from bassin.storage.scratch import checkpoint
from bassin.storage.table import Table
from bassin.storage.warehouse import Warehouse
from tests.support import (
    APRIL,
    LANDED_AT,
    MAY,
    as_text,
    assert_matches_sql,
    benefit,
    census,
    files_under,
    get_final_plan,
    offer,
    rows,
    stopping_at,
)

FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)


def land(landing: str, path: str, content, day: date = date(2025, 2, 3)) -> None:
    file = Path(landing, "raw", path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(
        content if isinstance(content, bytes) else as_text(content).encode()
    )
    mtime = datetime(day.year, day.month, day.day, tzinfo=UTC).timestamp()
    os.utime(file, (mtime, mtime))


@pytest.fixture
def store(spark, warehouse) -> RawStore:
    return RawStore(Warehouse(spark, warehouse))


def test_ingest_folder_loads_valid_files_and_rejects_corrupt_files(
    spark, landing, warehouse, store
):
    compressed = gzip.compress(
        f"{as_text(census(year='2021'))}\r\n\r\n{as_text(census())}".encode()
    )
    land(landing, "offers/current/é 1%.json", [offer(month="n.d."), 7])
    land(landing, "benefits/current/one.json", benefit(month=""))
    land(landing, "population/current/lines.json.gz", compressed)
    corrupt_files = {
        "cut.json.gz": compressed[:-12],
        "latin.json": '["é"]'.encode("latin-1"),
        "line.json": "{}\n{\n{}",
    }
    for name, content in {
        **corrupt_files,
        "a.JSON": [1],
        ".keep": "",
        "../archive/a.json": [1],
    }.items():
        land(landing, f"offers/current/{name}", content)
    assert rows(
        jobs.ingest_folder(spark, landing, warehouse),
        "source_name",
        "item_number",
        "period_text",
    ) == [
        ("benefits", 1, None),
        ("offers", 1, "n.d."),
        ("offers", 2, None),
        ("population", 1, "2021"),
        ("population", 2, "2024"),
    ]
    rejected_paths = rows(store.history().filter("outcome = 'rejected'"), "file_path")
    assert rejected_paths == [(f"raw/offers/current/{name}",) for name in corrupt_files]
    assert set(rows(store.records(OFFERS), "source_file")) == {
        ("raw/offers/current/é 1%.json",)
    }
    ineligible_df = jobs.landed_file_listing(spark, "unused", landing).filter(
        "NOT is_eligible"
    )
    expected = [("raw/offers/current/.keep", 0), ("raw/offers/current/a.JSON", 3)]
    assert rows(ineligible_df, "file_path", "size_bytes") == expected


@pytest.mark.parametrize(
    ("step", "order"),
    [((Table, "write"), "312"), ((raw_store, "move"), "123")],
    ids=["before history", "after history"],
)
def test_restart_loads_records_exactly_once(
    spark, landing, warehouse, store, step, order
):
    """A load interrupted before its history is written is retried with all pending files, in arrival order."""
    land(landing, "offers/current/b.json", [1, 2])
    with stopping_at(*step):
        jobs.ingest_folder(spark, landing, warehouse)
    assert store.records(OFFERS).isEmpty()
    land(landing, "offers/current/a.json", [3], day=date(2020, 1, 1))
    jobs.ingest_folder(spark, landing, warehouse)
    assert rows(store.records(OFFERS), "record_id", "raw_data") == list(
        enumerate(order, start=1)
    )


def test_overwritten_file_creates_new_snapshot_for_models(
    spark, empty, landing, warehouse, store
):
    land(landing, "offers/current/a.json", [offer(offers=1)])
    jobs.ingest_folder(spark, landing, warehouse)
    store.register(OFFERS)
    land(landing, "offers/current/a.json", [offer(offers=2)], day=date(2025, 3, 2))
    jobs.ingest_backfill(spark, empty, warehouse, landing)
    assert rows(store.records(OFFERS), "snapshot_date") == [
        (date(2025, 2, 1),),
        (date(2025, 3, 1),),
    ]
    assert rows(stg_offers(spark, store.data_dir), OFFERS.measure) == [(2,)]
    assert rows(
        spark.sql(f"SELECT raw_data:{OFFERS.measure}::int FROM RAW.offers_raw")
    ) == [(1,), (2,)]


def test_each_eligible_file_version_is_loaded_once(spark, landing, warehouse, store):
    land(landing, "offers/current/offers.json", [1])
    jobs.ingest_folder(spark, landing, warehouse)
    for name, content in {
        "offers.json": [1],
        "_fix.json": [2],
        ".deep/.json": [3],
    }.items():
        land(landing, f"offers/current/{name}", content, day=MARCH)
    for _ in range(2):
        assert rows(jobs.ingest_folder(spark, landing, warehouse), "record_json") == [
            ("1",),
            ("1",),
            ("2",),
            ("3",),
        ]


def test_running_stream_reloads_overwritten_file(spark, landing, store):
    stream = start_polling_stream(FileFolder(spark, landing), store, every="1 second")
    try:
        for version, day in enumerate((FEBRUARY, MARCH), start=1):
            land(landing, "offers/current/draft", [version], day)
            os.replace(
                f"{landing}/raw/offers/current/draft",
                f"{landing}/raw/offers/current/a.json",
            )
            deadline = time.monotonic() + 120
            while store.records(OFFERS).count() < version:
                assert stream.isActive and time.monotonic() < deadline
                time.sleep(0.5)
    finally:
        stream.stop()
    assert rows(store.records(OFFERS), "raw_data") == [("1",), ("2",)]


def test_runs_ingested_on_same_day_keep_their_snapshot_dates(
    spark, inputs, landing, warehouse, store
):
    for run_date in (APRIL, MAY):
        inputs.complete_run("offers", offer(offers=run_date.month), run=run_date)
        collect_offers(spark, inputs.dir, landing=landing)
        jobs.ingest_folder(spark, landing, warehouse)
    assert rows(store.records(OFFERS), "snapshot_date") == [(APRIL,), (MAY,)]
    assert rows(stg_offers(spark, store.data_dir), OFFERS.measure) == [(5,)]


def test_correction_adds_to_current_snapshot_until_new_snapshot_date_is_set(
    spark, landing, warehouse, store
):
    def ingest_and_stage(
        name: str, offer_count: int, day: date, **options
    ) -> list[int]:
        land(landing, f"offers/current/{name}.json", [offer(offers=offer_count)], day)
        jobs.ingest_folder(spark, landing, warehouse, **options)
        return [
            offer_count
            for (offer_count,) in rows(
                stg_offers(spark, store.data_dir), OFFERS.measure
            )
        ]

    land(landing, "offers/current/offers.json", [offer(offers=1), offer(offers=2)])
    assert ingest_and_stage("fix", 3, MARCH) == [1, 2, 3]
    assert rows(store.records(OFFERS), "snapshot_date") == [(FEBRUARY,)] * 3
    assert ingest_and_stage("fix", 4, APRIL) == [1, 2, 4]
    assert rows(store.records(OFFERS), "snapshot_date") == [(FEBRUARY,)] * 4
    assert ingest_and_stage("offers_of_may", 5, MAY, snapshot_date=MAY) == [5]


@pytest.mark.parametrize(
    ("landings", "months"),
    [
        ([("all", 2), ("fix", 3), ("fix", 4)], [2, 2, 2]),
        ([("all", 2), ("fix", 3), ("all", 4), ("fix", 5)], [2, 2, 4, 4]),
        ([("north", 2), ("north", 3), ("south", 3), ("south", 4)], [2, 3, 3, 4]),
    ],
    ids=[
        "repeated correction",
        "correction after a new snapshot",
        "zone that joins later",
    ],
)
def test_only_overwriting_a_snapshot_file_starts_new_snapshot(
    spark, store, landings, months
):
    versions = [
        (file_id, path, datetime(2025, month, 3), "offers", "loaded")
        for file_id, (path, month) in enumerate(landings)
    ]
    schema = "file_id bigint, file_path string, landed_at timestamp_ntz, source_name string, outcome string"
    files = create_small_dataframe(spark, versions, schema)
    snapshot_dates = rows(
        files.withColumns(store.log.dating(files, None)), "file_id", "snapshot_date"
    )
    assert [day for _, day in snapshot_dates] == [
        date(2025, month, 1) for month in months
    ]


def test_json_lines_are_split_without_reading_whole_file():
    class CountingBytesIO(io.BytesIO):
        n_read = 0

        def read(self, size=-1):
            block = super().read(size)
            self.n_read += len(block)
            return block

    records = (
        {"item": item, "text": "x" * (100_000 if item == 5000 else 80)}
        for item in range(40_000)
    )
    content = "".join(f"{json.dumps(record)}\n" for record in records).encode()
    stream = CountingBytesIO(content)
    splits = compute_splits(stream, 1 << 16)
    assert len(splits) > 50 and stream.n_read < len(content) / 5
    assert b"\n".join(split.read(stream, 1 << 20) for split in splits) == content


def test_large_files_are_read_in_splits_and_loads_are_batched_by_size(
    spark, landing, warehouse
):
    records = [
        {"text": 'a "],[" \\', "list": [item, {"b": "é,\n"}]} if item % 3 else [item]
        for item in range(40)
    ]
    lines = "".join(f"{as_text(record)}\r\n\n" for record in records)
    valid_files = {
        "array.json": records,
        "lines.json": lines,
        "pretty.json": json.dumps(records, indent=1),
    }
    valid_files |= {
        f"{name}.gz": gzip.compress(as_text(content).encode())
        for name, content in valid_files.items()
    }
    corrupt_files = {
        "cut.json": as_text(records)[:-1],
        "comma.json": f"{as_text(records)[:-1]},]",
        "late.json": lines + "{",
    }
    for name, content in {
        **valid_files,
        **corrupt_files,
        "one.json": {"all": records},
    }.items():
        land(landing, f"offers/current/{name}", content)
    files = FileFolder(spark, landing, piece_bytes=97)
    store = RawStore(Warehouse(spark, warehouse), bytes_per_load=7000)
    assert files.open(files.versions()).filter("length(file_text) > 300").count() == 1
    ingest_new_files(files, store)
    assert len(store.log.loads.commits()) == 2
    assert store.history().filter("outcome = 'rejected'").count() == len(corrupt_files)
    loaded_rows = rows(
        store.records(OFFERS), "record_id", "source_file", "item_number", "raw_data"
    )
    assert [row[0] for row in loaded_rows] == list(
        range(1, len(valid_files) * len(records) + 2)
    )
    for name in valid_files:
        actual = [
            (item_number, json.loads(text))
            for _, path, item_number, text in loaded_rows
            if path.endswith(name)
        ]
        assert actual == list(enumerate(records, start=1))


def test_file_overwritten_after_listing_is_deferred_to_next_scan(spark, landing, store):
    land(landing, "offers/current/a.json", [1])
    files = FileFolder(spark, landing)
    listed_versions = checkpoint(files.versions())
    land(landing, "offers/current/a.json", [2], day=MARCH)
    store.load(files, listed_versions)
    ingest_new_files(files, store)
    assert (
        rows(store.records(OFFERS), "raw_data") == [("2",)]
        and store.history().count() == 1
    )


def test_notification_loads_only_current_version_at_its_path(
    spark, inputs, landing, warehouse
):
    def run_ingestion(**options) -> list[tuple]:
        versions = jobs.ingest_relanded_files(
            spark, inputs.dir, landing, warehouse, **options
        )
        return rows(versions, "value_sum", "noticed_at", "outcome", "records_loaded")

    land(landing, "offers/current/_a.json", [offer(offers=1), offer(offers=2)])
    land(landing, "offers/current/silent.json", "[")
    land(landing, "offers/outside.json", [offer()])
    for delay, name in enumerate(
        ["_a.json", "_a.json", "gone.json", "../outside.json"], start=1
    ):
        inputs.notice(0, delay, delay, f"raw/offers/current/{name}")
    first_version = (3, LANDED_AT + timedelta(seconds=1), "loaded", 2)
    assert run_ingestion() == [first_version]
    land(landing, "offers/current/_a.json", [offer(offers=5)], day=MARCH)
    inputs.notice(0, 1, 9, "raw/offers/current/_a.json")
    second_version = (5, LANDED_AT + timedelta(seconds=9), "loaded", 1)
    assert run_ingestion(closing_sweep=True) == [
        (None, None, "rejected", 0),
        first_version,
        second_version,
    ]


def test_file_id_range_is_pushed_down_to_table_scan(spark, inputs, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    _, first_id, last_id, _ = (
        inputs.file("raw/offers/current/a.json", []) for _ in range(4)
    )
    files = FileTable(spark, inputs.dir)
    plan = get_final_plan(
        files.open(
            checkpoint(files.versions().filter(f"file_id IN ({first_id}, {last_id})"))
        )
    )
    assert (
        f"GreaterThanOrEqual(file_id,{first_id}), LessThanOrEqual(file_id,{last_id})"
        in plan
    )


def test_daily_status_is_derived_from_history_only(spark, inputs, warehouse):
    delayed_id, rejected_id, _ = (
        inputs.file(f"raw/offers/current/{len(text)}.json", text)
        for text in ("[1, 2]", "[1", "[3]")
    )
    inputs.notice(delayed_id, 1, seconds_late=5 * 86_400)
    inputs.notice(rejected_id, 2, seconds_late=-3600)
    jobs.ingest_on_notice(spark, inputs.dir, warehouse)
    inputs.notice(delayed_id, 1, seconds_late=86_400)
    jobs.warehouse_status(spark, inputs.dir, warehouse)
    files_before = files_under(warehouse)
    status = jobs.stored_status(spark, warehouse)
    assert status.count() == 8 and rows(
        status.filter("source_name = 'offers'").drop("source_name")
    ) == [
        (FEBRUARY, 0, 1, 0, 2, LANDED_AT, None, None),
        (
            date(2025, 2, 2),
            1,
            1,
            2,
            1,
            LANDED_AT,
            LANDED_AT + timedelta(days=1),
            "raw/offers/current/6.json",
        ),
    ]
    assert files_under(warehouse) == files_before
    assert all(
        "_history/" in file or "notice_log/" in file for file in status.inputFiles()
    )


def test_duplicate_notifications_load_file_once_across_batches(
    spark, inputs, warehouse
):
    first_id, second_id = (
        inputs.file("raw/offers/current/a.json", [offer()] * count) for count in (2, 3)
    )
    inputs.notice(first_id, message_id=1, seconds_late=50)
    inputs.notice(file_id=-1, message_id=2)
    jobs.ingest_on_notice(spark, inputs.dir, warehouse)
    for file_id, message_id in [(first_id, 1), (first_id, 3), (second_id, 4)]:
        inputs.notice(file_id, message_id)
    with stopping_at(RawStore, "load"):
        jobs.ingest_on_notice(spark, inputs.dir, warehouse)
    assert_matches_sql(
        jobs.ingest_on_notice(spark, inputs.dir, warehouse),
        inputs.dir,
        "ingest_on_notice",
    )


def test_repeated_backfill_and_late_notification_do_not_reload_file(
    spark, inputs, warehouse
):
    file_id = inputs.file("raw/offers/current/a.json", [offer(), offer()])
    for _ in range(2):
        assert rows(
            jobs.ingest_backfill(spark, inputs.dir, warehouse), "records_loaded"
        ) == [(2,)]
    inputs.notice(file_id, message_id=1)
    assert rows(
        jobs.ingest_on_notice(spark, inputs.dir, warehouse), "records_loaded"
    ) == [(2,)]


def test_preview_skips_any_number_of_corrupt_files(spark, inputs):
    for index in range(40):
        inputs.file(
            f"raw/offers/current/{index:02d}.json",
            [offer(offers=index)] * 2 if index % 9 == 0 else "[",
        )
    preview = jobs.landed_preview(spark, inputs.dir)
    assert preview.count() == 10
    assert_matches_sql(preview, inputs.dir, "landed_preview")


def test_ndjson_export_writes_raw_records_once_and_can_be_reingested(
    spark, empty, landing, warehouse, tmp_path
):
    records = [
        census(),
        {"text": 'é\n"😀"\u2028', "none": None, "big": 10**30, "list": [[], {}]},
        "7",
        None,
    ]
    land(
        landing,
        "population/current/a.json",
        json.dumps(records, indent=2).replace("1000\n", "1000.000\n"),
    )
    for _ in range(2):
        assert rows(
            jobs.ndjson_export(spark, empty, warehouse, landing),
            "line_count",
            "null_count",
        ) == [(4, 1)]
    (export_path,) = map(Path, files_under(f"{warehouse}/RAW/ndjson"))
    assert (
        list(map(json.loads, export_path.read_bytes().splitlines())) == records
        and b"1000.000" in export_path.read_bytes()
    )
    ((file_id, source_path),) = rows(
        Warehouse(spark, warehouse).table("RAW", "ndjson_files").read(),
        "file_id",
        "file_path",
    )
    assert (
        export_path.parts[-2:] == ("population", f"{file_id}_000000.json")
        and source_path == "raw/population/current/a.json"
    )

    land(
        str(tmp_path),
        f"population/current/{export_path.name}",
        export_path.read_bytes(),
    )
    jobs.ingest_folder(spark, str(tmp_path), warehouse)
    assert rows(stg_population(spark, warehouse), "geo", "obs_value_niveau") == [
        (None, None)
    ] * 3 + [("001", 1000)]


def test_year_partition_is_read_and_overwritten_independently(spark, inputs, warehouse):
    inputs.raw(
        "offers", offer(month="2022-01"), offer(month="2023-01"), offer(month=None)
    )
    jobs.year_partitioned_offers(spark, inputs.dir, warehouse)
    files_before = files_under(warehouse)
    assert (
        len({Path(file).parent for file in files_before if file.endswith(".parquet")})
        == 3
    )
    inputs.raw("offers", offer(month="2022-01"), offer(month="2023-01"))
    totals = jobs.year_partitioned_offers(
        spark, inputs.dir, warehouse, only_that_year=True
    )
    assert rows(totals, "offers") == [(20,)]
    assert {Path(file).parent.name for file in totals.inputFiles()} == {"annee=2023"}
    assert files_before.items() <= files_under(warehouse).items()
    assert OffersByYear(Warehouse(spark, warehouse)).read_year(2022).count() == 1
    inputs.raw("offers", offer(month="2022-01"), snapshot=date(2025, 2, 1))
    assert jobs.year_partitioned_offers(
        spark, inputs.dir, warehouse, only_that_year=True
    ).isEmpty()
