"""Test parsing and type casting of raw records. The malformed records are synthetic."""

import json
from datetime import date
from itertools import product

import pytest

from bassin.datasets import BENEFITS, POPULATION
from bassin.models import jobs
from bassin.models.staging import PARSED, parse_records, type_records
from bassin.operators.frames import create_small_dataframe
from bassin.storage.warehouse import STAGING, Warehouse
from tests.support import DECEMBER, benefit, census, offer, rows

# Column name -> {raw JSON value: expected value after casting}.
TYPE_CAST_CASES = {
    "nb_alloc": {
        **{
            "12": 12,
            "2.5": 3,
            "-2.5": -3,
            "2.49": 2,
            "1e3": 1000,
            '"12"': 12,
            '"-0.5"': -1,
            '"007"': 7,
        },
        **{
            "2.49999999999999999": 2,
            "-0.50000000000000001": -1,
            "25e-1": 3,
            "3.5": 4,
            "2.51": 3,
        },
        **{"9007199254740993": 9007199254740993, '"9223372036854775807"': 2**63 - 1},
        **dict.fromkeys(
            [
                "1e30",
                "9223372036854775808",
                "true",
                "[1]",
                "{}",
                "null",
                '""',
                '"1e3"',
                '"+4"',
                '" 4"',
            ]
        ),
        **dict.fromkeys(
            ['"n.d."', '"<5"', '"1 250"', '"37,5"', '"5."', '".5"', '"NaN"', '"12\\n"']
        ),
    },
    "aj_moy": {
        "35.64": 35.64,
        "7": 7.0,
        '"-1.25"': -1.25,
        "1E2": 100.0,
        '"Infinity"': None,
        "1e999": None,
    },
    "code_departement": {
        '"02A"': "02A",
        "7": "7",
        '" é "': " é ",
        '"\\u00e9"': "é",
        "true": "true",
        '""': None,
    },
    "departement": {
        **{
            number: number
            for number in ("12345678.5", "1.10", "1e999", "-0.12345678901234567890")
        },
        **{
            '"St. 1.10 \\"e\\""': 'St. 1.10 "e"',
            '"Infinity"': "Infinity",
            '[1.10, "2.0"]': '[1.10,"2.0"]',
        },
    },
    "annee_mois": {
        '"2023-04"': date(2023, 4, 1),
        **dict.fromkeys(
            [
                '"2023-13"',
                '"2023-00"',
                '"03/2023"',
                '"2023-04-15"',
                '"2023-4"',
                '"2023-4 "',
                "202304",
            ]
        ),
        **dict.fromkeys(['" 2023-4"', '"+023-04"', '"2023-4T"', '"2023-04 "']),
    },
}


@pytest.mark.parametrize("column", TYPE_CAST_CASES)
def test_values_are_cast_or_nulled_without_affecting_other_fields(spark, column):
    payloads = [
        f'{{"{column}": {value}, "region": "North"}}'
        for value in TYPE_CAST_CASES[column]
    ]
    typed_rows = type_records(
        create_small_dataframe(spark, zip(payloads), "raw_data string"),
        BENEFITS,
        carry=[],
    ).collect()
    assert (
        dict(zip(TYPE_CAST_CASES[column], (row[column] for row in typed_rows)))
        == TYPE_CAST_CASES[column]
    )
    assert {row.region for row in typed_rows} == {"North"}


def test_non_object_record_yields_row_of_nulls(spark, inputs):
    valid_json = json.dumps(benefit(nb_od="3"))
    inputs.raw(
        "benefits",
        None,
        valid_json[:-1],
        valid_json + valid_json,
        f"{valid_json} x",
        f"[{valid_json}]",
        json.dumps(valid_json),
    )
    assert (
        rows(jobs.stg_benefits(spark, inputs.dir), *BENEFITS.columns)
        == [(None,) * 20] * 6
    )


@pytest.mark.parametrize(
    ("dataset", "record"),
    [(BENEFITS, benefit(aj_moy=1.5, fdd="2")), (POPULATION, census())],
)
def test_json_validation_matches_python_for_single_character_mutations(
    spark, dataset, record
):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    valid_json = json.dumps(record)
    payloads = {valid_json[:pos] for pos in range(len(valid_json))} | {
        valid_json[:pos] + inserted + valid_json[pos + num_deleted :]
        for pos, inserted, num_deleted in product(
            range(len(valid_json) + 1), ["", *'"\\{}[],:\t x0'], (0, 1)
        )
    }
    parsed_df = parse_records(
        create_small_dataframe(spark, zip(payloads), "raw_data string"), dataset
    )
    assert (
        set(rows(parsed_df.dropna(subset=PARSED), "raw_data"))
        ^ set(zip(filter(is_json_object, payloads)))
        == set()
    )


def test_only_latest_snapshot_is_staged_regardless_of_load_time(spark, inputs):
    inputs.raw("offers", offer(offers=1), offer(offers=1))
    inputs.raw("offers", offer(offers=2), snapshot=DECEMBER, hours_late=2000)
    assert rows(jobs.stg_offers(spark, inputs.dir), "nombre_d_offres_d_emploi") == [
        (1,),
        (1,),
    ]


def test_keys_are_case_sensitive_at_every_level(spark, inputs):
    inputs.raw(
        "population",
        {"dimensions": {"geo": "1", "AGE": "_T"}, "measures": 5},
        {"Dimensions": {"GEO": "1"}},
    )
    assert rows(jobs.stg_population(spark, inputs.dir), "geo", "age") == [
        (None, None),
        (None, "_T"),
    ]


def test_prefilter_keeps_records_with_escaped_values(spark, inputs):
    inputs.raw("offers", json.dumps(offer(offers=4)))
    inputs.raw("population", json.dumps(census()).replace('"_T"', '"\\u005fT"'))
    assert rows(
        jobs.offers_enriched(spark, inputs.dir),
        "nb_offres_collectees",
        "population_active",
    ) == [(4, 1000)]


@pytest.mark.parametrize(
    ("record", "culprit"),
    [(benefit(claimants="n.d."), "nb_alloc"), ("{", "the record")],
)
def test_strict_mode_raises_and_preserves_existing_table(
    spark, inputs, warehouse, record, culprit
):
    inputs.raw("benefits", benefit(claimants=5, depense="", aj_moy=None))
    jobs.stg_benefits(spark, inputs.dir, warehouse, strict=True)
    inputs.raw("benefits", record)
    with pytest.raises(Exception, match=f"cannot type {culprit}"):
        jobs.stg_benefits(spark, inputs.dir, warehouse, strict=True)
    assert rows(
        Warehouse(spark, warehouse).table(STAGING, "stg_benefits").read(), "nb_alloc"
    ) == [(5,)]
