from datetime import date

from bassin.history import jobs
from bassin.models import lineage
from bassin.models.jobs import mart_monthly_evolution
from bassin.storage.table import Table
from bassin.storage.warehouse import HISTORY, MARTS, QUALITY, Warehouse
from tests.support import (
    DECEMBER,
    JANUARY,
    NOVEMBER,
    InputTables,
    assert_matches_sql,
    benefit,
    files_under,
    offer,
    rows,
    stopping_at,
)

MERGED_COLUMNS = (
    "nombre_d_offres_d_emploi",
    "first_snapshot",
    "last_snapshot",
    "revisions",
)


def test_compaction_deduplicates_raw_payloads(spark, inputs, warehouse):
    inputs.raw("offers", "{}", "{ }", None, None, snapshot=DECEMBER)
    inputs.raw("offers", "{}")
    jobs.raw_compaction(spark, inputs.dir, warehouse)
    compacted_df = Warehouse(spark, warehouse).table(HISTORY, "offers_compacted").read()
    assert rows(compacted_df, "raw_data", "copies", "is_current") == [
        (None, 2, False),
        ("{ }", 1, False),
        ("{}", 2, True),
    ]


def test_offers_upsert_handles_crash_rerun_and_late_records(spark, inputs, warehouse):
    def run_upsert() -> list[tuple]:
        return rows(jobs.offers_upsert(spark, inputs.dir, warehouse), *MERGED_COLUMNS)

    inputs.raw("offers", offer(offers=1), snapshot=NOVEMBER)
    inputs.raw("offers", offer(offers=None), snapshot=DECEMBER)
    with stopping_at(Table, "write", lambda table, _, commit: commit.version == 1):
        run_upsert()
    stored_df = Warehouse(spark, warehouse).table(HISTORY, "offer_cells").read()
    assert rows(stored_df, *MERGED_COLUMNS) == [(1, NOVEMBER, NOVEMBER, 0)]
    assert run_upsert() == run_upsert() == [(None, NOVEMBER, DECEMBER, 1)]
    inputs.raw("offers", offer(offers=1), snapshot=DECEMBER, hours_late=500)
    inputs.raw("offers", offer(offers=1), snapshot=JANUARY)
    assert run_upsert() == [(1, NOVEMBER, JANUARY, 0)]


def test_offers_upsert_merges_late_records_from_older_snapshots(
    spark, inputs, warehouse
):
    inputs.raw("offers", offer("early"), snapshot=DECEMBER)
    inputs.raw("offers", offer("both", offers=2))
    jobs.offers_upsert(spark, inputs.dir, warehouse)
    inputs.raw(
        "offers",
        offer("both", offers=1),
        offer("tail"),
        snapshot=DECEMBER,
        hours_late=900,
    )
    inputs.raw("offers", offer("both", offers=2), snapshot=NOVEMBER, hours_late=2000)
    assert rows(
        jobs.offers_upsert(spark, inputs.dir, warehouse),
        "code_departement",
        *MERGED_COLUMNS,
    ) == [
        ("both", 2, NOVEMBER, JANUARY, 2),
        ("early", 10, DECEMBER, DECEMBER, 0),
        ("tail", 10, DECEMBER, DECEMBER, 0),
    ]
    files_before = files_under(warehouse)
    jobs.offers_upsert(spark, inputs.dir, warehouse)
    assert files_under(warehouse) == files_before


def test_benefits_merge_handles_replayed_and_out_of_order_files(
    spark, inputs, warehouse
):
    inputs.raw("benefits", benefit("kept"), benefit("replaced", depense=5))
    corrections = [benefit("replaced", claimants=1), benefit("inserted")]
    inputs.file("raw/benefits/current/fix.json", corrections, minutes_late=9)
    rejected_id = inputs.file("raw/benefits/current/cut.json", "[{")
    jobs.merge_landed_benefits(spark, inputs.dir, warehouse)
    inputs.file("raw/benefits/current/older.json", [benefit("replaced", claimants=2)])
    merged_df = jobs.merge_landed_benefits(spark, inputs.dir, warehouse)
    assert_matches_sql(merged_df, inputs.dir, "merge_landed_benefits")
    assert rows(merged_df, "merge_action") == rows(merged_df, "code_departement")
    assert rows(
        Warehouse(spark, warehouse).table(QUALITY, "rejected_benefit_files").read(),
        "file_id",
    ) == [(rejected_id,)]


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward, warehouse
):
    for is_first_run in (True, False):
        assert (
            jobs.incremental_evolution_refresh(spark, awkward, warehouse).isEmpty()
            != is_first_run
        )
        stored_df = (
            Warehouse(spark, warehouse).table(MARTS, "mart_monthly_evolution").read()
        )
        assert_matches_sql(stored_df, awkward, "mart_monthly_evolution")


def test_incremental_refresh_writes_only_changed_territory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lineage, "_MOST_AMENDMENTS", 2)
    inputs = InputTables(tmp_path / "RAW")
    warehouse = str(tmp_path)
    table = Warehouse(spark, warehouse).table(MARTS, "mart_monthly_evolution")
    inputs.raw("benefits", benefit("changed"), benefit("same"))
    inputs.raw("offers", offer("changed"), offer("same"))
    mart_monthly_evolution(spark, warehouse, warehouse)
    for offer_count, commit_kinds in [
        (20, ["full", "changes"]),
        (30, ["full", "changes", "changes"]),
        (40, ["full"]),
    ]:
        inputs.raw("offers", offer("changed"))
        changes = jobs.incremental_evolution_refresh(spark, warehouse, warehouse)
        assert rows(changes, "code_departement", "change_type") == [
            ("changed", "update")
        ]
        assert [commit.kind for commit in table.commits()] == commit_kinds
        assert spark.read.parquet(table.folder(table.commits()[-1])).count() == (
            2 if commit_kinds == ["full"] else 1
        )
        assert rows(
            spark.table("MARTS.mart_monthly_evolution"), "nb_offres_collectees"
        ) == [(10,), (offer_count,)]
    inputs.raw("offers", offer("changed"))
    assert rows(
        mart_monthly_evolution(spark, warehouse, warehouse), "nb_offres_collectees"
    ) == [(10,), (50,)]


def test_reverted_territory_name_creates_new_version(spark, inputs):
    names = [
        ("01", "Old"),
        ("01", "Old"),
        ("01", "New"),
        ("03", "Old"),
        ("04", "New"),
        ("04", "Old"),
        ("06", "Old"),
    ]
    inputs.raw(
        "offers",
        *(offer(month=f"2024-{month}", departement=name) for month, name in names),
    )
    assert rows(
        jobs.territory_history(spark, inputs.dir),
        "version_number",
        "departement",
        "valid_to",
    ) == [
        (1, "Old", date(2024, 4, 1)),
        (2, "New", date(2024, 6, 1)),
        (3, "Old", None),
    ]


def test_territory_codes_are_linked_by_name_ignoring_case_and_unicode_form(
    spark, inputs
):
    names = [
        ("7", "ÉTANG "),
        ("007", "e\u0301tang"),
        ("007", "Lac"),
        ("8", "Etang"),
        ("8", " "),
        ("9", " "),
    ]
    inputs.raw("benefits", *(benefit(code, departement=name) for code, name in names))
    inputs.raw("offers", offer("070", departement="lac"))
    groups = rows(jobs.territory_identity(spark, inputs.dir))
    assert groups == [
        ("007", "007", 3),
        ("070", "007", 3),
        ("7", "007", 3),
        ("8", "8", 1),
        ("9", "9", 1),
    ]
