"""Test data quality checks, quarantine and profiling. The invalid records are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, make_date

from bassin.datasets import DATASETS
from bassin.operators.frames import create_small_dataframe
from bassin.quality import jobs, profiling
from bassin.quality.checks import (
    AcceptedValues,
    Coverage,
    Relationship,
    RowCheck,
    Unique,
    audit,
    not_null,
)
from bassin.quality.suite import CHECKS
from bassin.storage.warehouse import QUALITY, STAGING, Warehouse
from bassin.vocabulary import OFFER_SERIES_KEY
from tests.support import (
    DECEMBER,
    JANUARY,
    assert_frames_equal,
    benefit,
    query_duckdb,
    offer,
    rows,
)


def is_near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_suite_has_expected_check_count():
    assert sum(map(len, CHECKS.values())) == 48


def test_audit_counts_failing_rows_per_check(spark):
    data = [
        ("a", 1),
        ("a", -1),
        ("d'or", None),
        ("X", 2),
        ("X", -2),
        ("Y", 5),
        (None, 0),
        (None, 0),
    ]
    df = create_small_dataframe(spark, data, "code string, amount int")
    checks = [
        *not_null("code", "amount"),
        RowCheck("positive", "amount", "amount <= 0"),
        AcceptedValues("code", ("a", "d'or")),
        Unique("code"),
        Coverage("code", 4),
        Coverage("amount", 7),
        Relationship(
            "code", create_small_dataframe(spark, [["a"], [None]], "known string")
        ),
    ]
    summary = audit(df, checks, control="amount").first()
    assert (summary.row_count, summary.control_total) == (8, 5)
    expected = [2, 1, 4, 2, 2, 0, 1, 3]
    assert [result.failures for result in summary.results] == expected
    assert [check.failing_rows(df).count() for check in checks] == expected


def test_month_gap_check_spans_year_boundary_and_ignores_duplicate_months(
    spark, inputs
):
    months = ("2023-11", "2023-12", "2023-12", "2024-02", "2024-03")
    inputs.raw(
        "benefits",
        *(benefit(month=month, claimants=i) for i, month in enumerate(months)),
    )
    inputs.raw("offers", offer())
    assert rows(jobs.check_month_gaps(spark, inputs.dir), "missing_months") == [(1,)]


def test_clean_records_pass_all_checks_and_reconcile_with_quarantine(
    spark, awkward, warehouse
):
    jobs.staging_quarantine(spark, awkward, warehouse)
    store = Warehouse(spark, warehouse)
    quarantined = rows(
        store.table(QUALITY, "quarantine").read(), "source_name", "record_id"
    )
    for dataset in DATASETS:
        clean_df = store.table(STAGING, f"clean_{dataset.name}").read()
        ids = rows(clean_df, "record_id") + [
            (record_id,) for source, record_id in quarantined if source == dataset.name
        ]
        assert sorted(ids) == rows(
            query_duckdb(awkward, f"SELECT record_id FROM {dataset.staging_model}")
        )
        assert not any(
            result.failures
            for result in audit(clean_df, CHECKS[dataset.staging_model]).first().results
        )


def test_schema_drift_recurses_into_objects_but_not_arrays(spark, inputs):
    inputs.raw("offers", {"a": 1}, snapshot=DECEMBER)
    inputs.raw(
        "offers",
        '{"\\u0061": 1.5}',
        {"a": ""},
        {"A": {"b": {"c": [{"d": 1}]}, "e": {}}},
        '{"a": NaN}',
        "[{}]",
    )
    assert rows(
        jobs.schema_drift(spark, inputs.dir),
        "snapshot_date",
        "field_path",
        "json_type",
        "is_new",
    ) == [
        (DECEMBER, "a", "number", True),
        (JANUARY, "A.b.c", "array", True),
        (JANUARY, "a", "number", False),
        (JANUARY, "a", "string", True),
    ]


def test_approx_column_profile_is_within_tolerance(spark, awkward):
    staging_tables = {
        dataset.staging_model: query_duckdb(
            awkward, f"SELECT * FROM {dataset.staging_model}"
        )
        for dataset in DATASETS
    }
    profile = rows(jobs.approx_column_profile(spark, awkward))
    assert len(profile) == 42
    for model, column_name, row_count, null_count, approx_distinct in profile:
        column = staging_tables[model][column_name]
        assert (row_count, null_count) == (len(column), column.null_count)
        assert is_near(approx_distinct, len(set(column.drop_null().to_pylist())))


def test_approx_series_coverage_is_within_tolerance(spark, awkward):
    exact_sql = f"""
        SELECT period, count(*), count(DISTINCT ({", ".join(OFFER_SERIES_KEY)})), count(DISTINCT code_departement)
        FROM stg_offers, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS periods (period)
        WHERE date IS NOT NULL AND {" || ".join(OFFER_SERIES_KEY)} IS NOT NULL
        GROUP BY period"""
    coverage_df = jobs.approx_series_coverage(spark, awkward)
    for actual, expected in zip(
        rows(coverage_df), rows(query_duckdb(awkward, exact_sql)), strict=True
    ):
        assert actual[:2] == expected[:2] and all(
            map(is_near, actual[2:], expected[2:])
        )


def test_sketches_stay_small_and_ignore_duplicates_at_high_cardinality(spark):
    month = make_date(lit(2024), col("id") % 2 + 1, lit(1))
    offers_df = spark.range(300_000).select(
        month.alias("date"), *(F.hex("id").alias(name) for name in OFFER_SERIES_KEY)
    )
    sketches_df, doubled_sketches_df = (
        profiling.monthly_series_sketches(df)
        for df in (offers_df, offers_df.union(offers_df).repartition(3))
    )
    assert sketches_df.agg(F.max(length("series"))).first()[0] < 140_000
    assert_frames_equal(
        profiling.series_coverage(sketches_df).drop("row_count"),
        profiling.series_coverage(doubled_sketches_df).drop("row_count"),
    )
    assert all(
        is_near(*counts)
        for counts in rows(
            profiling.series_coverage(sketches_df), "approx_series", "row_count"
        )
    )
    assert is_near(
        profiling.profile_columns(offers_df, ["qualification"]).first().approx_distinct,
        300_000,
    )
