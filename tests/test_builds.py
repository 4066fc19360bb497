from datetime import date

import pytest

from bassin.catalogue import get_all_jobs
from bassin.cli import main
from bassin.datasets import DATASETS, OFFERS
from bassin.ingestion.raw_store import RawStore
from bassin.models.lineage import MODELS, register_models
from bassin.plans import jobs
from bassin.plans.build import ChecksFailedError, check_results, get_models_with_status
from bassin.sources.snapshots import StaleSourcesError
from bassin.storage.table import Table
from bassin.storage.warehouse import MARTS, Warehouse
from tests.support import (
    DECEMBER,
    JANUARY,
    NOVEMBER,
    InputTables,
    assert_matches_sql,
    benefit,
    census,
    query_duckdb,
    files_under,
    jobseeker,
    offer,
    rows,
    stopping_at,
)

CODES = [f"{number:03d}" for number in range(96)]
MART_NAMES = ["mart_territory_snapshot", "mart_imbalance", "mart_monthly_evolution"]


def add_valid_snapshot(inputs: InputTables, snapshot_date: date) -> None:
    for source, make_record in (
        ("benefits", benefit),
        ("offers", offer),
        ("population", census),
    ):
        inputs.raw(source, *map(make_record, CODES), snapshot=snapshot_date)
    inputs.raw("jobseekers", jobseeker(), snapshot=snapshot_date)


def test_refreshes_skip_unrelated_models_and_recover_from_crash(
    spark, awkward, warehouse
):
    jobs.full_refresh(spark, awkward, warehouse, gate="warn")
    population_mtimes = files_under(f"{warehouse}/STAGING/stg_population")
    with stopping_at(
        Table, "write", lambda table, *_: table.location.endswith("dim_territory")
    ):
        jobs.monthly_refresh(spark, awkward, warehouse, gate="warn")
    assert_matches_sql(
        jobs.monthly_refresh(spark, awkward, warehouse, gate="warn"),
        awkward,
        "monthly_refresh",
    )
    assert files_under(f"{warehouse}/STAGING/stg_population") == population_mtimes

    monthly_dirs = [
        f"{warehouse}/{name}"
        for name in (
            "STAGING/stg_benefits",
            "STAGING/stg_offers",
            "MARTS/dim_territory",
        )
    ]
    monthly_mtimes = list(map(files_under, monthly_dirs))
    jobs.annual_refresh(spark, awkward, warehouse, gate="warn")
    assert list(map(files_under, monthly_dirs)) == monthly_mtimes

    for model in MODELS.values():
        table_name = f"{model.layer}.{model.name}"
        assert (spark.catalog.getTable(table_name).tableType == "VIEW") == (
            model.layer == "INTERMEDIATE"
        )
        assert_matches_sql(spark.table(table_name), awkward, model.name)
    checks_df = check_results(Warehouse(spark, warehouse)).read()
    assert rows(checks_df.groupBy("build").count()) == [(0, 48), (1, 37), (2, 26)]


def test_jobs_query_built_warehouse_without_reading_raw_tables(
    spark, awkward, warehouse
):
    jobs.full_refresh(spark, awkward, warehouse, gate="warn")
    for job_name in (
        "rate_alert",
        "regional_curve",
        "offers_cube",
        "territory_month_panel",
        "quality_report",
    ):
        result_df = get_all_jobs()[job_name](spark, warehouse)
        assert_matches_sql(result_df, awkward, job_name)
        assert not any("_raw" in file for file in result_df.inputFiles())
    register_models(Warehouse(spark, warehouse, catalog_prefix="later_"))
    assert_matches_sql(
        spark.table("later_INTERMEDIATE.offers_enriched"), awkward, "offers_enriched"
    )


def test_default_quality_gate_reports_failed_model_and_builds_independent_models(
    spark, inputs, warehouse
):
    add_valid_snapshot(inputs, JANUARY)
    inputs.raw("offers", offer(type_d_emploi="Stage"))
    with pytest.raises(
        ChecksFailedError, match="checks failed on stg_offers;"
    ) as exc_info:
        jobs.full_refresh(spark, inputs.dir, warehouse)
    assert get_models_with_status("skipped", exc_info.value.outcomes) == [
        "offers_enriched",
        "dim_territory",
        *MART_NAMES,
    ]
    failed_checks_df = (
        check_results(Warehouse(spark, warehouse)).read().filter("NOT passed")
    )
    assert rows(failed_checks_df, "model", "column_name", "failures") == [
        ("stg_offers", "type_d_emploi", 1)
    ]


def test_quality_gate_is_enforced_without_explicit_warehouse(spark, inputs):
    inputs.raw("population", census(sex="X"))
    with pytest.raises(ChecksFailedError, match="stg_population"):
        jobs.annual_refresh(spark, inputs.dir)


def test_replay_applies_quality_gate_per_snapshot_and_keeps_last_valid_marts(
    spark, inputs, warehouse, caplog
):
    inputs.raw("benefits", benefit(), snapshot=NOVEMBER)
    add_valid_snapshot(inputs, DECEMBER)
    inputs.raw("benefits", benefit(claimants=501), snapshot=JANUARY)
    report = {
        (day, model): rest
        for day, model, *rest in rows(
            jobs.gated_build_replay(spark, inputs.dir, warehouse)
        )
    }

    november = {name: ["passed", 0, 0] for name in MODELS} | {
        "mart_territory_snapshot": ["failed", 0, 1]
    }
    november |= {
        "stg_benefits": ["passed", 1, 0],
        "unemployment_rate": ["passed", 1, 0],
    }
    december = {
        name: ["passed", 1 if name in ("stg_jobseekers", "dim_age_band") else 96, 0]
        for name in MODELS
    }
    january = december | {
        "stg_benefits": ["passed", 1, 0],
        "unemployment_rate": ["failed", 1, 1],
    }
    january |= {name: ["skipped", None, None] for name in MART_NAMES}
    expected = {NOVEMBER: november, DECEMBER: december, JANUARY: january}
    assert report == {
        (day, model): outcome
        for day, models in expected.items()
        for model, outcome in models.items()
    }
    assert (
        Warehouse(spark, warehouse).table(MARTS, "mart_imbalance").read().count() == 96
    )
    assert "build of 2025-01-01: checks failed on unemployment_rate" in caplog.text


def test_replay_matches_point_in_time_builds_with_manually_applied_quality_gate(
    spark, awkward, tmp_path
):
    expected = []
    for day in (NOVEMBER, DECEMBER, JANUARY):
        as_of_inputs, status = InputTables(tmp_path / str(day)), {}
        for table in (dataset.raw_table for dataset in DATASETS):
            as_of_inputs.add(
                table,
                rows(
                    query_duckdb(
                        awkward, f"SELECT * FROM {table} WHERE snapshot_date <= '{day}'"
                    )
                ),
            )
        ungated_report = query_duckdb(
            as_of_inputs.dir, "SELECT model, row_count, failed_checks FROM full_refresh"
        )
        metrics = {model: rest for model, *rest in rows(ungated_report)}
        for name, model in MODELS.items():
            upstream_passed = all(
                status[parent] == "passed" for parent in model.parents
            )
            row_count, failed_checks = (
                metrics[name] if upstream_passed else (None, None)
            )
            status[name] = (
                "skipped"
                if not upstream_passed
                else "failed" if failed_checks else "passed"
            )
            expected.append((day, name, status[name], row_count, failed_checks))
    assert rows(jobs.gated_build_replay(spark, awkward)) == sorted(expected)


def test_initial_load_resumes_from_any_stage_without_duplicates(
    spark, inputs, landing, warehouse
):
    for source, record in (
        ("benefits", benefit()),
        ("offers", offer()),
        ("population", census()),
    ):
        inputs.complete_run(source, record)
    for stage in ((RawStore, "load"), (jobs, "build")):
        with stopping_at(*stage):
            jobs.initial_load(spark, inputs.dir, landing, warehouse, gate="warn")
    mart_df = jobs.initial_load(spark, inputs.dir, landing, warehouse, gate="warn")
    assert rows(mart_df, "nb_offres", "score_desequilibre") == [(10, 11)]
    built_warehouse = Warehouse(spark, warehouse)
    assert (
        RawStore(built_warehouse).records(OFFERS).count(),
        check_results(built_warehouse).read().count(),
    ) == (1, 48)


def test_refresh_rejects_stale_sources(spark, inputs):
    add_valid_snapshot(inputs, DECEMBER)
    inputs.raw("offers", offer())
    with pytest.raises(StaleSourcesError, match="for benefits, jobseekers"):
        jobs.monthly_refresh(spark, inputs.dir, collected_since=JANUARY)
    assert (
        main(
            [
                "monthly_refresh",
                "--data-dir",
                inputs.dir,
                "--collected-since",
                "2025-01-01",
            ]
        )
        == 1
    )


def test_cli_forwards_options_and_writes_output(spark, inputs, tmp_path):
    inputs.file("a.json", "")
    output_dir = str(tmp_path / "labels")
    options = [
        "--data-dir",
        inputs.dir,
        "--frequencies",
        "yearly",
        "daily",
        "--output",
        output_dir,
    ]
    assert main(["period_labels", *options]) == 0
    assert rows(spark.read.parquet(output_dir), "period_label") == [
        ("2025",),
        ("20250201",),
    ]
