"""Test API collection into the landing directory. All responses, including malformed ones, are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from bassin.datasets import OFFERS
from bassin.sources import jobs
from bassin.sources.collection import collect
from bassin.sources.landing import Landing
from bassin.sources.services import (
    LiveService,
    RecordedService,
    Request,
    Scope,
    make_url_fetcher,
)
from bassin.storage.folder import Folder
from bassin.storage.table import Table
from tests.support import (
    APRIL,
    JUNE,
    MAY,
    benefit,
    census,
    files_under,
    offer,
    rows,
    stopping_at,
)


def landed(landing_dir: str) -> dict[str, list]:
    """Read the records of each landed snapshot without using Spark."""
    return {
        f"{snapshot_dir.parent.name}/{snapshot_dir.name}": [
            record
            for part in sorted(snapshot_dir.glob("*.json"))
            for record in json.loads(part.read_bytes())
        ]
        for snapshot_dir in Path(landing_dir).glob("raw/*/*/*")
    }


def test_landed_records_preserve_all_fields_except_geometry(spark, inputs, landing):
    expected = benefit(
        departement="Côte-d'Été",
        unknown={"geo_centre": [1.5, None]},
        nb_od="7",
        fdd=None,
    )
    inputs.complete_run(
        "benefits", {"geo_centre": {"lon": 1}, **expected, "geo_departement": [[1, 2]]}
    )
    assert rows(
        jobs.collect_benefits(spark, inputs.dir, landing=landing), "field_count"
    ) == [(len(expected),)]
    assert landed(landing) == {"current/benefits_01.json": [expected]}
    assert "Côte-d'Été" in next(Path(landing).rglob("2025-*.json")).read_text(
        encoding="utf-8"
    )


@pytest.mark.parametrize("source", ["benefits", "offers"])
def test_preserves_json_number_literals(spark, inputs, source):
    records = [
        '{"a":0.12345678901234567890,"b":[1e999,-0.0,1.50],"c":"2.50\\" 1.0"}',
        "12345678.5",
    ]
    inputs.responses(
        source,
        ("probe", {"total_count": 2}),
        (0, f'{{"took": 0.25, "results": [{", ".join(records)}]}}'),
    )
    records_df = jobs.collect_source(spark, inputs.dir, source)
    assert rows(records_df, "item_number", "record_json") == list(
        enumerate(records, start=1)
    )


def test_logs_total_count_of_failed_zones(spark, inputs, landing, caplog):
    for zone in range(30):
        inputs.responses("offers", ("probe", None, 500), zone=str(zone))
    jobs.collect_offers(spark, inputs.dir, landing=landing)
    assert (
        f"failed in 30 zones, where requests for [2024] went unanswered; see file:{landing}/reports"
        in caplog.text
    )


def test_collection_filters_by_zone_run_date_and_year(spark, inputs):
    for zone, run_date, year in [
        ("01", MAY, 2023),
        ("01", APRIL, 2023),
        ("02", MAY, 2023),
        ("01", MAY, 2022),
    ]:
        inputs.complete_run("offers", offer(), zone=zone, run=run_date, year=year)
    inputs.responses("offers", ("probe", None, 500), run=MAY, year=2024)
    records_df = jobs.collect_offers(
        spark, inputs.dir, zones=["01"], run_date=MAY, first_year=2023, last_year=2023
    )
    assert rows(records_df, "zone_code", "run_date", "query_year") == [
        ("01", MAY, 2023)
    ]


def test_large_run_is_split_into_files_in_descending_year_order(spark, inputs, landing):
    records = [offer(offers=count) for count in range(450)]
    inputs.complete_run("offers", *records[250:], year=2023)
    inputs.complete_run("offers", *records[:250], year=2024)
    collect(
        RecordedService.in_folder(spark, inputs.dir),
        Scope([OFFERS]),
        Landing(spark, landing),
        pages_per_file=2,
    )
    assert landed(landing) == {"current/offers_01.json": records}
    assert len(list(Path(landing).rglob("2025-*.json"))) == 3


def test_runs_archive_previous_snapshot_and_report_status(
    spark, inputs, landing, caplog
):
    inputs.complete_run("offers", offer(offers=1), run=APRIL)
    inputs.complete_run("offers", run=MAY)
    inputs.responses(
        "offers", ("probe", {"total_count": 101}), (0, {"results": [offer()]}), run=JUNE
    )
    jobs.collect_offers(spark, inputs.dir, landing=landing, run_date=APRIL)
    jobs.collect_offers(spark, inputs.dir, landing=landing)
    assert landed(landing) == {
        "archive/offers_01_202505.json": [offer(offers=1)],
        "archive/offers_01_202506.json": [],
    }
    assert rows(
        Landing(spark, landing).reports.read(), "run_date", "status", "record_count"
    ) == [
        (APRIL, "landed", 1),
        (APRIL, "skipped", 1),
        (MAY, "landed", 0),
        (JUNE, "failed", 0),
    ]
    assert "run of 2025-06-01 failed" in caplog.text


def test_rerunning_completed_runs_is_idempotent(spark, inputs, landing):
    for population, run_date in enumerate((APRIL, MAY, JUNE)):
        inputs.complete_run("population", census(people=population), run=run_date)
    snapshots = rows(jobs.snapshot_archive_rotation(spark, inputs.dir, landing))
    mtimes = files_under(f"{landing}/raw")
    assert landed(landing)["archive/population_01_2025.json"] == [census(people=1)]
    assert rows(jobs.snapshot_archive_rotation(spark, inputs.dir, landing)) == snapshots
    assert files_under(f"{landing}/raw") == mtimes


def test_rerun_after_crash_lands_each_record_exactly_once(spark, inputs, landing):
    inputs.complete_run("offers", offer(offers=1), run=APRIL)
    jobs.collect_offers(spark, inputs.dir, landing=landing)
    inputs.complete_run("offers", offer(offers=2), run=MAY)
    with stopping_at(Table, "append"):
        jobs.collect_offers(spark, inputs.dir, landing=landing)
    archived = {"archive/offers_01_202505.json": [offer(offers=1)]}
    assert landed(landing) == archived
    jobs.collect_offers(spark, inputs.dir, landing=landing)
    assert landed(landing) == {**archived, "current/offers_01.json": [offer(offers=2)]}


def test_task_is_retried_after_failure_during_snapshot_move(
    spark, inputs, landing, tmp_path, monkeypatch
):
    original_move = Folder.move
    marker = tmp_path / "lost"

    def move_and_fail_once(folder: Folder, source: str, target: str) -> None:
        original_move(folder, source, target)
        if "/archive/" in target and not marker.exists():
            marker.touch()
            raise OSError("lost for the test")

    monkeypatch.setattr(Folder, "move", move_and_fail_once)
    inputs.complete_run("offers", offer(offers=1), run=APRIL)
    inputs.complete_run("offers", offer(offers=2), run=MAY)
    jobs.collect_offers(spark, inputs.dir, landing=landing)
    assert marker.exists()
    assert landed(landing) == {
        "archive/offers_01_202505.json": [offer(offers=1)],
        "current/offers_01.json": [offer(offers=2)],
    }


def test_pagination_stops_at_max_pages_with_warning(spark, inputs, caplog):
    page = {"observations": [census()], "paging": {"isLast": False}}
    inputs.responses(
        "population", *((page_number, page) for page_number in range(1, 503))
    )
    assert jobs.collect_population(spark, inputs.dir).count() == 500
    assert "[2024] reached 500 pages" in caplog.text
    assert rows(
        jobs.extract_completeness(spark, inputs.dir), "pages_needed", "status"
    ) == [(500, "capped")]


def test_resume_plan_lists_all_missing_pages_for_large_total_count(spark, inputs):
    inputs.responses(
        "offers",
        ("probe", {"total_count": 2_500_001}),
        (100, {}),
        (0, None, 503),
        (0, None, None),
    )
    missing_pages = rows(
        jobs.collection_resume_plan(spark, inputs.dir),
        "page_ref",
        "attempts",
        "last_status",
    )
    assert missing_pages == [
        (0, 2, None),
        *((offset, 0, None) for offset in range(200, 2_500_001, 100)),
    ]


def test_live_run_retries_and_fetches_only_missing_pages_on_resume(
    spark, tmp_path, landing
):
    def write_response(filename: str, body: dict) -> None:
        (tmp_path / filename).write_text(json.dumps(body))

    def run_collection(source: str) -> int:
        options = {
            "zones": ["01"],
            "run_date": MAY,
            "first_year": 2025,
            "service": service,
        }
        return jobs.collect_source(spark, "unused", source, landing, **options).count()

    base_url = tmp_path.as_uri()
    log_path = str(tmp_path / "log")
    urls = {
        "offers": base_url + "/{page_limit}-{page_offset}",
        "population": base_url + "/page-{page_number}",
    }
    service = LiveService(
        spark, make_url_fetcher(urls), log_path, connections=2, retry_waits=(0, 0)
    )
    write_response("1-0", {"total_count": 101})
    write_response("100-0", {"results": [offer()] * 100})
    assert run_collection("offers") == 0
    write_response("100-100", {"results": [offer()]})
    assert run_collection("offers") == 101
    request_counts_df = (
        Table(spark, log_path).read().groupBy("page_limit", "page_offset").count()
    )
    assert rows(request_counts_df) == [(1, 0, 1), (100, 0, 1), (100, 100, 4)]
    for page_number in (1, 2, 3):
        write_response(
            f"page-{page_number}",
            {"observations": [census()], "paging": {"isLast": page_number == 2}},
        )
    assert run_collection("population") == 2


def test_unreachable_service_is_treated_as_timeout(tmp_path):
    fetch = make_url_fetcher({"offers": tmp_path.as_uri() + "/{zone_code}"})
    assert fetch(Request("offers", "a/b", date(2025, 1, 1), 2024, 1)) == (None, None)


def test_rejects_unknown_source(spark, empty):
    with pytest.raises(ValueError, match="weather"):
        jobs.collect_source(spark, empty, "weather")
