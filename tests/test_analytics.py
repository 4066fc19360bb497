from bisect import bisect_left, bisect_right
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from bassin.analytics import jobs
from bassin.vocabulary import MAIN_AGE_BANDS
from tests.support import benefit, census, query_duckdb, offer, rows


def build_census_records(
    geo: str, cells: np.ndarray, age_totals: np.ndarray, sex_totals: np.ndarray
) -> list[dict]:
    counts = dict(zip(product("MF", MAIN_AGE_BANDS), cells.flat))
    counts |= dict(zip(product(["_T"], MAIN_AGE_BANDS), age_totals)) | dict(
        zip(product("MF", ["_T"]), sex_totals)
    )
    return [
        census(geo, people=population, age=age, sex=sex)
        for (sex, age), population in counts.items()
    ]


def test_rate_alert_writes_idempotently_in_descending_order_and_skips_empty_output(
    spark, inputs, warehouse
):
    claimants = {"a": 120, "b": 135, "c": 200, "d": 135}
    inputs.raw(
        "benefits",
        *(benefit(code, claimants=count) for code, count in claimants.items()),
    )
    inputs.raw("offers", *map(offer, claimants))
    inputs.raw("population", *map(census, claimants))
    assert jobs.rate_alert(spark, inputs.dir, warehouse, threshold=20).isEmpty()
    assert not Path(warehouse).exists()
    for _ in range(2):
        jobs.rate_alert(spark, inputs.dir, warehouse)
    text = "".join(
        part.read_text() for part in sorted(Path(warehouse).rglob("part*.txt"))
    )
    assert text == "Territory c: 20.0%\nTerritory b: 13.5%\nTerritory d: 13.5%\n"


def test_raking_matches_iterative_proportional_fitting(spark, inputs):
    rng = np.random.default_rng(0)
    tables = {
        f"{i}": [rng.lognormal(5, 2, shape) for shape in ((2, 5), 5, 2)]
        for i in range(9)
    }
    balanced = rng.uniform(1, 99, (2, 5))
    tables["balanced"] = [balanced, balanced.sum(axis=0), 3 * balanced.sum(axis=1)]
    inputs.raw(
        "population",
        census("0", people=1, sex="M"),
        *build_census_records("incomplete", *tables["0"])[1:],
    )
    inputs.raw(
        "population",
        *(
            record
            for geo, table in tables.items()
            for record in build_census_records(geo, *table)
        ),
    )
    inputs.raw(
        "population",
        census("0", people=0, sex="M"),
        census("0", people=1, sex="M", measure="OTHER"),
    )
    actual = {
        row[:3]: row[3]
        for row in rows(
            jobs.census_raking(spark, inputs.dir), "geo", "sex", "age", "fitted"
        )
    }
    assert len(actual) == 10 * len(tables)
    assert [
        actual["balanced", *cell] for cell in product("MF", MAIN_AGE_BANDS)
    ] == list(balanced.flat)
    for geo, (cells, age_totals, sex_totals) in tables.items():
        for _ in range(20_000):
            cells = cells * (sex_totals / cells.sum(axis=1))[:, None]
            cells = cells * age_totals / cells.sum(axis=0)
        fitted = [actual[geo, *cell] for cell in product("MF", MAIN_AGE_BANDS)]
        assert fitted == pytest.approx(list(cells.flat), rel=1e-9)


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(spark, sample):
    scores_sql = "SELECT year(annee_mois), list(score_desequilibre ORDER BY score_desequilibre) FROM mart_imbalance"
    scores_by_year = dict(
        rows(
            query_duckdb(
                sample, f"{scores_sql} WHERE score_desequilibre IS NOT NULL GROUP BY 1"
            )
        )
    )
    actual = rows(jobs.approx_score_quantiles(spark, sample))
    assert [year for year, *_ in actual] == list(scores_by_year)
    for year, count, min_score, max_score, *quantiles in actual:
        scores = scores_by_year[year]
        tolerance = 0.005 * count + 1
        assert (count, min_score, max_score) == (len(scores), scores[0], scores[-1])
        for prob, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert value in scores
            assert (
                bisect_left(scores, value) + 1 - tolerance
                <= prob * count
                <= bisect_right(scores, value) + tolerance
            )


def test_similar_territories_are_nearest_neighbours_by_rate_curve(spark, sample):
    rates_sql = "SELECT code_departement, list(rate ORDER BY annee_mois) FROM rate_series WHERE year(annee_mois) = 2023"
    curves = {
        code: np.array(curve)
        for code, curve in rows(
            query_duckdb(sample, f"{rates_sql} GROUP BY 1 HAVING count(*) = 12")
        )
    }
    peers = rows(jobs.similar_territories(spark, sample, year=2023))
    assert len(peers) == 5 * len(curves)
    for code, rank, peer, distance in peers:
        distances = {
            other: np.linalg.norm(curves[code] - curves[other])
            for other in curves
            if other != code
        }
        assert distance == pytest.approx(distances[peer])
        assert distance == pytest.approx(sorted(distances.values())[rank - 1])


def test_between_region_mismatch_is_zero_for_single_region(spark, inputs):
    inputs.raw("benefits", benefit("a", claimants=75), benefit("b", claimants=25))
    inputs.raw("offers", offer("a", offers=1), offer("b", offers=3))
    assert rows(
        jobs.mismatch_index(spark, inputs.dir), "between_territories", "between_regions"
    ) == [(0.5, 0)]


def test_qualification_wide_growth_has_no_local_effect(spark, inputs):
    counts = {
        ("a", "2023-01"): 10,
        ("a", "2024-01"): 20,
        ("b", "2023-01"): 10,
        ("b", "2024-01"): 10,
    }
    inputs.raw(
        "offers",
        *(
            offer(code, month, count, qualification=code)
            for (code, month), count in counts.items()
        ),
    )
    effects = rows(jobs.offer_growth_effects(spark, inputs.dir))
    assert effects == [
        ("a", 2024, 1, 10, 20, 5, 5, 0),
        ("b", 2024, 1, 10, 10, 5, -5, 0),
    ]
