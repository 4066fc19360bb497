"""Test data quality checks and load reports against hand-calculated values. The invalid records are synthetic."""

from datetime import date, timedelta
from hashlib import sha256

import pytest

from bassin.catalogue import get_all_jobs
from bassin.vocabulary import COLLECTED_OFFERS, JOB_TYPES, RATE_COLUMN
from tests.support import (
    APRIL,
    DECEMBER,
    JANUARY,
    LANDED_AT,
    InputTables,
    benefit,
    census,
    query_duckdb,
    jobseeker,
    offer,
    rows,
)

JOBS = get_all_jobs()
MONTH = date(2024, 1, 1)


@pytest.fixture(scope="module")
def faulty(tmp_path_factory) -> str:
    """Create input tables with one data quality issue of each type."""
    inputs = InputTables(tmp_path_factory.mktemp("faulty"))
    inputs.raw(
        "benefits",
        benefit(),
        benefit(claimants=600),
        benefit(month="2024-03", region=None),
        benefit("1"),
    )
    inputs.raw("offers", offer(offers=-4), *[offer("002", type_d_emploi="Stage")] * 2)
    inputs.raw("jobseekers", jobseeker("a"), jobseeker(people=None))
    inputs.raw(
        "population", census(), census("REG-1", age="Y_LT15"), census("REG-1", age="_T")
    )
    return inputs.dir


@pytest.mark.parametrize(
    ("name", "condition", "expected"),
    [
        (
            "check_not_null",
            "failures > 0",
            [
                ("stg_benefits", "region", 4, 1),
                ("stg_jobseekers", "nombre_de_demandeurs_d_emploi", 2, 1),
            ],
        ),
        (
            "check_unique",
            "failures > 0",
            [
                ("mart_imbalance", 2, 1, 2),
                ("mart_monthly_evolution", 2, 1, 2),
                ("stg_benefits", 3, 1, 2),
            ],
        ),
        (
            "check_accepted_values",
            "true",
            [
                ("stg_jobseekers", "categorie", "a", 1),
                ("stg_offers", "type_d_emploi", "Stage", 2),
            ],
        ),
        (
            "check_relationships",
            "true",
            [("stg_benefits", "1", 1), ("stg_population", "REG-1", 2)],
        ),
        ("check_territory_coverage", "true", [(1, 96, False)]),
        (
            "check_score_non_negative",
            "true",
            [(MONTH, "001", 100, -4, 10, -27.5), (MONTH, "001", 600, -4, 60, -240)],
        ),
        ("active_population", "true", [("001", 2024, 1000)]),
        (
            "dim_age_band",
            "true",
            [
                ("Y25T54", "25 à 54 ans", True, 3),
                ("Y_LT15", "Moins de 15 ans", False, 1),
                ("_T", "_T", False, 99),
            ],
        ),
        (
            "duplicate_offer_cells",
            "true",
            [(MONTH, "002", COLLECTED_OFFERS, "Stage", "Skilled", 2, 1, 10)],
        ),
        (
            "territory_freshness",
            "true",
            [
                ("001", date(2024, 3, 1), MONTH, 0, 0, 2024, False),
                ("002", None, MONTH, None, 0, None, False),
                ("1", MONTH, None, 2, None, None, False),
            ],
        ),
        (
            "raw_to_typed_tables",
            "true",
            [
                ("benefits", "2024-01", 3, 3, 800),
                ("benefits", "2024-03", 1, 1, 100),
                ("jobseekers", "2024-01", 2, 1, 10),
                ("offers", "2024-01", 3, 3, 16),
                ("population", "2024", 3, 3, 3000),
            ],
        ),
        (
            "quality_report",
            "NOT passed",
            [
                ("mart_imbalance", "non_negative", "score_desequilibre", 2, False),
                ("mart_monthly_evolution", "month_gaps", "annee_mois", 1, False),
                ("mart_territory_snapshot", "coverage", "code_departement", 1, False),
                ("stg_benefits", "not_null", "region", 1, False),
                ("stg_jobseekers", "accepted_values", "categorie", 1, False),
                (
                    "stg_jobseekers",
                    "not_null",
                    "nombre_de_demandeurs_d_emploi",
                    1,
                    False,
                ),
                ("stg_offers", "accepted_values", "type_d_emploi", 1, False),
                ("unemployment_rate", "rate_range", RATE_COLUMN, 1, False),
            ],
        ),
    ],
)
def test_detects_each_quality_issue_without_false_positives(
    spark, faulty, name, condition, expected
):
    assert rows(JOBS[name](spark, faulty).filter(condition)) == expected


def test_rate_range_bounds_are_inclusive(spark, inputs):
    inputs.raw(
        "benefits", *(benefit(claimants=count) for count in (-1, 0, 5000, 5001, None))
    )
    inputs.raw("population", census(people=10_000))
    assert rows(JOBS["check_rate_range"](spark, inputs.dir), RATE_COLUMN) == [
        (-0.01,),
        (50.01,),
    ]


def test_offer_count_overflow_nulls_only_affected_month(spark, inputs):
    inputs.raw("benefits", benefit(), benefit(month="2024-02"))
    inputs.raw("offers", offer(offers=2**63 - 1), offer(), offer(month="2024-02"))
    assert rows(JOBS["mart_imbalance"](spark, inputs.dir), "nb_offres") == [
        (None,),
        (10,),
    ]
    assert rows(JOBS["check_territory_coverage"](spark, inputs.dir, minimum=1)) == [
        (1, 1, True)
    ]


def test_reconciles_published_offer_totals_with_detail_rows(spark, inputs):
    totals = [
        offer(code, offers=20, type_d_emploi="Total")
        for code in ("equal", "lower", "bare")
    ]
    details = [
        offer("equal"),
        offer("equal", type_d_emploi=JOB_TYPES[1]),
        offer("lower", offers=17),
        offer("loose"),
    ]
    inputs.raw("offers", *totals, *details)
    actual = rows(
        JOBS["offers_total_reconciliation"](spark, inputs.dir),
        "code_departement",
        "difference",
        "problem",
    )
    assert actual == [
        ("bare", None, "no_detail"),
        ("loose", None, "no_total"),
        ("lower", 3, "mismatch"),
    ]


def test_reconciles_combined_categories_with_components(spark, inputs):
    inputs.raw(
        "jobseekers",
        *map(jobseeker, "ABC"),
        jobseeker("ABC", people=30),
        jobseeker("ABCDE", people=30),
    )
    inputs.raw("jobseekers", jobseeker("C", people=11))
    result_df = JOBS["jobseeker_category_reconciliation"](spark, inputs.dir)
    assert [row[4:] for row in rows(result_df)] == [
        ("ABC", 30, 3, 31, "mismatch"),
        ("ABCDE", 30, 3, 31, "incomplete"),
    ]


def test_audit_sample_is_reproducible(spark, inputs):
    inputs.raw("offers", *map(str, range(25)))
    inputs.raw("offers", None, file="small.json")
    *large_load_ids, small_load_id = (
        record_id
        for (record_id,) in rows(
            query_duckdb(inputs.dir, "SELECT record_id FROM offers_raw")
        )
    )
    sampled_ids = sorted(
        large_load_ids, key=lambda record_id: sha256(str(record_id).encode()).digest()
    )[:10]
    expected = [
        *((record_id, 25) for record_id in sorted(sampled_ids)),
        (small_load_id, 1),
    ]
    assert (
        rows(JOBS["raw_audit_sample"](spark, inputs.dir), "record_id", "load_rows")
        == expected
    )


def test_snapshot_diff_compares_latest_loaded_values(spark, inputs):
    inputs.raw(
        "offers",
        offer("same"),
        offer("gone"),
        offer("blank"),
        offer("up", offers=1),
        snapshot=DECEMBER,
    )
    inputs.raw(
        "offers",
        offer("same", offers=3),
        offer("same"),
        offer("new"),
        offer("blank", offers=None),
        offer("up"),
    )
    diff_df = JOBS["snapshot_diff"](spark, inputs.dir)
    assert rows(
        diff_df, "code_departement", "change_type", "old_value", "new_value"
    ) == [
        ("blank", "revised", 10, None),
        ("gone", "removed", 10, None),
        ("new", "added", None, 10),
        ("up", "revised", 1, 10),
    ]


def test_revision_sizes_aggregate_upward_and_downward_revisions(spark, inputs):
    inputs.raw(
        "benefits",
        benefit("a"),
        benefit("b"),
        benefit("c", claimants=200),
        snapshot=DECEMBER,
    )
    inputs.raw(
        "benefits",
        benefit("a", claimants=130),
        benefit("b", claimants=90),
        benefit("c", claimants=200),
    )
    inputs.raw("benefits", benefit("unpaired"))
    assert rows(JOBS["revision_sizes"](spark, inputs.dir)) == [
        (JANUARY, MONTH, 3, 2, 20, 10)
    ]


def test_service_reliability_counts_requests_by_outcome_and_attempts_by_error_type(
    spark, inputs
):
    retried = [(0, None, None), (0, "<html>"), (0, {})]
    inputs.responses(
        "offers",
        ("probe", {}),
        *retried,
        (100, {}, 503),
        (100, None, 500),
        (100, "[]"),
        (200, {}),
    )
    assert rows(JOBS["service_reliability"](spark, inputs.dir)) == [
        ("offers", APRIL, 4, 2, 1, 1, 1, 2, 2)
    ]


def test_ingest_status_uses_earliest_notification(spark, inputs):
    loaded_id, rejected_id, _ = (
        inputs.file("raw/offers/current/a.json", text)
        for text in ("[1, 2]", "[1", "[3]")
    )
    for file_id, delay in [(loaded_id, 9), (loaded_id, 2.5), (rejected_id, 99)]:
        inputs.notice(file_id, file_id, delay)
    status = rows(JOBS["ingest_status"](spark, inputs.dir))
    assert status[2] == ("offers", 1, 1, 1, 2, LANDED_AT + timedelta(seconds=2.5), 2.5)
    assert status[0] == ("benefits", 0, 0, 0, 0, None, None)
