"""Tests for the monthly cycle and for resuming failed runs. All API responses are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from bassin.datasets import OFFERS
from bassin.ingestion.raw_store import RawStore
from bassin.models import staging
from bassin.plans.build import ChecksFailedError
from bassin.plans.jobs import initial_load, monthly_cycle
from bassin.sources.jobs import collect_offers, collection_resume
from bassin.sources.landing import Landing
from bassin.sources.services import LiveService, Request
from bassin.storage.table import Table
from bassin.storage.warehouse import MARTS, QUALITY, STAGING, Warehouse
from tests.support import (
    APRIL,
    MAY,
    as_text,
    assert_matches_sql,
    benefit,
    census,
    files_under,
    offer,
    rows,
    stopping_at,
)
from tests.test_collection import landed

LATER_RESPONSES_TABLE = "api_later_responses"


def test_monthly_cycle_backfills_months_and_is_idempotent_after_crash_or_rerun(
    spark, inputs, landing, warehouse
):
    def run_cycle() -> list[tuple]:
        changes = monthly_cycle(spark, inputs.dir, landing, warehouse, gate="warn")
        return rows(
            changes,
            "cycle_month",
            "code_departement",
            "nb_alloc",
            "change_type",
            "nb_offres",
        )

    inputs.complete_run(
        "benefits", benefit("a", claimants=130), benefit("b"), benefit("c")
    )
    inputs.complete_run("population", *map(census, "abc"))
    for zone in "abc":
        inputs.complete_run("offers", offer(zone), zone=zone)
    inputs.complete_run("offers", offer("a", offers=40), zone="a", run=MAY)
    inputs.responses("offers", ("probe", None, 500), zone="a", run=date(2025, 5, 20))
    inputs.responses("offers", ("probe", None, 500), zone="b", run=MAY)
    inputs.complete_run("offers", zone="c", run=MAY)

    with stopping_at(
        Table,
        "write",
        lambda table, *_: table.location.endswith("imbalance_changes")
        and table.exists(),
    ):
        run_cycle()
    inserts = [
        (APRIL, "a", 130, "insert", 10),
        (APRIL, "b", 100, "insert", 10),
        (APRIL, "c", 100, "insert", 10),
    ]
    assert run_cycle() == [
        *inserts,
        (MAY, "a", 130, "update", 40),
        (MAY, "c", 100, "delete", 10),
    ]
    files_before = files_under(warehouse)
    storage = Warehouse(spark, warehouse)
    assert len(run_cycle()) == 5 and files_under(warehouse) == files_before

    assert_matches_sql(
        storage.table(MARTS, "mart_imbalance").read(), inputs.dir, "initial_load"
    )
    assert rows(RawStore(storage).records(OFFERS), "snapshot_date") == [
        (APRIL,)
    ] * 3 + [(MAY,)]
    assert (
        "".join(part.read_text() for part in Path(warehouse).rglob("part*.txt"))
        == "Territory a: 13.0%\n" * 2
    )
    zones = (
        storage.table(QUALITY, "cycle_zones")
        .read()
        .filter(f"cycle_month = '{MAY}' AND source_name = 'offers'")
    )
    assert rows(zones, "zone_code", "run_in_force", "is_behind", "failed_runs") == [
        ("a", MAY, False, [date(2025, 5, 20)]),
        ("b", APRIL, True, [MAY]),
        ("c", MAY, False, []),
    ]
    loads = (
        storage.table(QUALITY, "cycle_loads").read().filter("source_name = 'offers'")
    )
    assert rows(loads, "cycle_month", "files_loaded", "records_loaded") == [
        (APRIL, 3, 3),
        (MAY, 5, 4),
    ]


def test_backfill_casts_each_record_once(
    spark, inputs, landing, warehouse, monkeypatch
):
    typed_record_ids = []
    original_type_records = staging.type_records

    def spy_type_records(records, *args):
        typed_record_ids.extend(rows(records, "record_id"))
        return original_type_records(records, *args)

    monkeypatch.setattr(staging, "type_records", spy_type_records)
    for zone, record_count in (("a", 2), ("b", 5000), ("c", 2)):
        inputs.complete_run("offers", *[offer(zone)] * record_count, zone=zone)
    inputs.complete_run("offers", offer("a", offers=40), zone="a", run=MAY)
    inputs.complete_run("offers", zone="c", run=MAY)
    monthly_cycle(spark, inputs.dir, landing, warehouse, gate="warn")
    staged_df = Warehouse(spark, warehouse).table(STAGING, "stg_offers").read()
    assert (
        rows(staged_df, "code_departement", OFFERS.measure)
        == [("a", 40)] + [("b", 10)] * 5000
    )
    assert len(typed_record_ids) == len(set(typed_record_ids)) == 5005


def test_default_quality_gate_leaves_failing_month_pending(
    spark, inputs, landing, warehouse
):
    inputs.complete_run("offers", offer(type_d_emploi="Stage"))
    with pytest.raises(ChecksFailedError, match="stg_offers"):
        monthly_cycle(spark, inputs.dir, landing, warehouse)
    assert not Path(warehouse, "HISTORY/imbalance_changes").exists()


def test_initial_load_rerun_after_newer_run_matches_fresh_load(
    spark, inputs, landing, warehouse
):
    inputs.complete_run("benefits", benefit())
    for run_date, offer_count in ((APRIL, 10), (MAY, 20)):
        inputs.complete_run("offers", offer(offers=offer_count), run=run_date)
        inputs.complete_run("population", census(), run=run_date)
        mart = initial_load(spark, inputs.dir, landing, warehouse, gate="warn")
        assert rows(mart, "nb_offres", "population_active") == [(offer_count, 1000)]


def test_resume_fetches_only_missing_pages_and_continues_from_previous_resume(
    spark, inputs, landing
):
    def make_page(offer_count: int) -> dict:
        return {"results": [offer(offers=offer_count)]}

    def resume() -> list[tuple]:
        records = collection_resume(spark, inputs.dir, landing)
        return rows(records, "query_year", "page_ref", "fetched_later", "main_value")

    inputs.responses(
        "offers", ("probe", {"total_count": 201}), (0, make_page(1)), (100, None, 500)
    )
    inputs.complete_run("offers", offer(offers=9), run=MAY)
    collect_offers(spark, inputs.dir, landing=landing)
    inputs.responses(
        "offers",
        ("probe", {"total_count": 1}),
        (0, make_page(-1)),
        (100, make_page(2)),
        (300, make_page(-1)),
        log=LATER_RESPONSES_TABLE,
    )
    inputs.complete_run("offers", offer(offers=4), year=2023, log=LATER_RESPONSES_TABLE)
    inputs.complete_run("offers", offer(offers=-1), run=MAY, log=LATER_RESPONSES_TABLE)
    assert resume() == []
    inputs.responses(
        "offers", (200, None, None), (200, make_page(3)), log=LATER_RESPONSES_TABLE
    )
    assert (
        resume()
        == resume()
        == [
            (2023, 0, True, 4),
            (2024, 0, False, 1),
            (2024, 100, True, 2),
            (2024, 200, True, 3),
        ]
    )
    assert landed(landing) == {
        "current/offers_01.json": [offer(offers=9)],
        "archive/offers_01_2025-04-01.json": [
            offer(offers=offer_count) for offer_count in (1, 2, 3, 4)
        ],
    }
    reports = Landing(spark, landing).resume_reports.read()
    assert rows(
        reports, "status", "requests_fetched", "requests_lacking", "record_count"
    ) == [
        ("failed", 3, 1, 0),
        ("landed", 1, 0, 4),
        ("skipped", 0, 0, 4),
    ]


def test_resume_from_live_service_paginates_to_last_page(
    spark, inputs, landing, tmp_path
):
    pages = [
        as_text(
            {"observations": [census(people=page)], "paging": {"isLast": page == 3}}
        )
        for page in range(5)
    ]

    def fetch(request: Request) -> tuple[int, str]:
        return 200, pages[request.page_number]

    inputs.responses("population", (1, pages[1]), (2, None, None))
    service = LiveService(
        spark, fetch, str(tmp_path / "log"), connections=1, retry_waits=()
    )
    resumed_df = collection_resume(spark, inputs.dir, landing, service)
    assert rows(resumed_df, "page_ref", "fetched_later") == [
        (1, False),
        (2, True),
        (3, True),
    ]
    assert landed(landing) == {
        "current/population_01.json": [census(people=number) for number in (1, 2, 3)]
    }
