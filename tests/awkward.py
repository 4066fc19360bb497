"""Small input tables covering many data quality problems. All records and corruptions are synthetic."""

import json
from collections.abc import Iterator
from copy import deepcopy
from datetime import date
from itertools import product
from random import Random

from bassin.vocabulary import JOB_TYPES, MAIN_AGE_BANDS, OFFER_TYPES
from tests.support import (
    APRIL,
    DECEMBER,
    JANUARY,
    JUNE,
    MAY,
    NOVEMBER,
    InputTables,
    as_text,
    benefit,
    census,
    jobseeker,
    format_month,
    offer,
)

SOURCES = ("benefits", "offers", "jobseekers", "population")

_CODES = ("001", "02A", "007", "Ｚ9", "😀1")
_MONTHS = [format_month(index, first_year=2022) for index in range(36)]
_ODD_VALUES = (
    *(None, "", " ", True, [], [1, "a"], {"a": {"b": None}}),
    *(
        0,
        -3,
        7,
        2.5,
        -2.5,
        "12",
        "-0.5",
        "007",
        "n.d.",
        "<5",
        "1 250",
        "37,5",
        "1e3",
        "+4",
        "5.",
        "NaN",
        "12\n",
    ),
    *(
        "2023-13",
        "03/2023",
        "2023-04-15",
        "2023-4",
        " 2023-04",
        "1999-12",
        "2024",
        "20245",
        "٢٠٢٤",
    ),
    *(
        "Total",
        "total",
        "_T",
        "Territory 001 ",
        "TERRITORY 02A",
        "Zé",
        "Zé",
        'a "b" \\ c',
        "{}",
    ),
)
_NON_OBJECT_PAYLOADS = (
    None,
    "",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"date": "2024-01"}]',
    "{'date': '2024-01'}",
    "{} {}",
    "{},",
)


def write_edge_case_tables(inputs: InputTables) -> str:
    rng = Random(1)
    for source in SOURCES:
        _add_raw_records(inputs, source, rng)
        _add_api_responses(inputs, source, rng)
        _add_files(inputs, source, rng)
    sex_age_pairs = product(("M", "F", "_T"), (*MAIN_AGE_BANDS, "_T"))
    inputs.raw(
        "population",
        *(
            census("REG-1", "n.d.", rng.randint(1, 99), age, sex)
            for sex, age in sex_age_pairs
        ),
    )
    inputs.responses("weather", ("probe", {"total_count": 1}), (0, {"results": [{}]}))
    inputs.notice(inputs.file("raw/weather/current/a.json", [{}]), message_id=-1)
    inputs.notice(file_id=-5, message_id=-2)
    return inputs.dir


def _generate_clean_records(source: str, rng: Random) -> Iterator[dict]:
    if source == "benefits":
        for code, month in product(_CODES, _MONTHS):
            counts = {
                name: rng.randint(1, 90)
                for name in ("nb_indemnises", "nb_od", "nb_reprises", "fdd")
            }
            amounts = {
                "aj_moy": rng.randint(120, 160) / 4,
                "depense": rng.randint(1, 10**6) / 4,
            }
            yield benefit(code, month, rng.randint(300, 420), **counts, **amounts)
    elif source == "offers":
        for code, month, offer_type, job_type in product(
            _CODES[:-1], _MONTHS, OFFER_TYPES, JOB_TYPES[1:]
        ):
            fields = {
                "type_d_offre_d_emploi": offer_type,
                "type_d_emploi": job_type,
                "code_region": code[1],
            }
            yield offer(code, month, rng.randint(0, 4), **fields)
    elif source == "jobseekers":
        for category, month, age in product(
            ("A", "B", "C", "ABC", "ABCDE"), _MONTHS[::2], ("Young", "Old", "Total")
        ):
            yield jobseeker(
                category, month, rng.randint(0, 2) * len(category), age_detaille=age
            )
    else:
        for code, year, sex, age in product(
            _CODES[1:], "234", ("M", "F", "_T"), (*MAIN_AGE_BANDS, "_T")
        ):
            yield census(code, f"202{year}", rng.randint(3600, 4400) / 4, age, sex)


def _generate_dirty_records(
    source: str, rng: Random, fraction: float = 1.0
) -> list[dict]:
    """Sample a fraction of the source's records, randomly dropping, duplicating or corrupting some."""
    records = []
    for clean_record in _generate_clean_records(source, Random(2)):
        for _ in range(
            rng.choices((0, 1, 2, 3), (1, 40, 3, 1))[0]
            if rng.random() < fraction
            else 0
        ):
            records.append(
                _corrupt_record(clean_record, rng)
                if rng.random() < 0.2
                else clean_record
            )
    return records


def _corrupt_record(clean_record: dict, rng: Random) -> dict:
    record = node = deepcopy(clean_record)
    key = rng.choice(list(node))
    while isinstance(node[key], dict) and rng.random() < 0.9:
        node = node[key]
        key = rng.choice(list(node))
    if rng.random() < 0.1:
        node[key.swapcase()] = node.pop(key)
    else:
        node[key] = rng.choice(_ODD_VALUES)
    return record


def _add_raw_records(inputs: InputTables, source: str, rng: Random) -> None:
    snapshot_dates = (
        (JANUARY, date(2024, 1, 1))
        if source == "population"
        else (DECEMBER, JANUARY, NOVEMBER)
    )
    for snapshot_date in snapshot_dates:
        payloads = [
            json.dumps(record, ensure_ascii=rng.random() < 0.1)
            for record in _generate_dirty_records(source, rng)
        ]
        inputs.raw(
            source,
            *payloads[20:],
            *_NON_OBJECT_PAYLOADS,
            payloads[0][:-1],
            payloads[0] + "x",
            snapshot=snapshot_date,
        )
        inputs.raw(
            source,
            *payloads[:25],
            snapshot=snapshot_date,
            hours_late=rng.choice((3, 26, 900)),
            file="late.json",
        )


def _add_api_responses(inputs: InputTables, source: str, rng: Random) -> None:
    first_page, records_key = (
        (1, "observations") if source == "population" else ("probe", "results")
    )
    geo_record = {
        "geo_centre": {"lon": 1.5},
        "geo_departement": [[1, 2]],
        "note": 'say " x" {"geo_centre": 1}',
    }
    edge_cases = [None, 7, "7", '{"a": 1}', [{"geo_centre": 1}], {}, geo_record]
    inputs.complete_run(
        source, *_generate_dirty_records(source, rng, 0.1), zone="01", run=APRIL
    )
    inputs.complete_run(
        source, *_generate_dirty_records(source, rng), *edge_cases, zone="01", run=MAY
    )
    inputs.responses(
        source,
        (first_page, "<html>"),
        (first_page, None, None),
        (first_page, {}, 503),
        zone="01",
        run=JUNE,
    )
    inputs.complete_run(
        source, *_generate_dirty_records(source, rng, 0.1), zone="é 2/%", year=2025
    )
    inputs.responses(
        source,
        (first_page, '{"total_count": 1'),
        (first_page, {"total_count": "1", records_key: 5}),
        zone="é 2/%",
    )
    inputs.responses(source, (first_page, "[]"), zone="é 2/%", year=1990)
    inputs.responses(source, (first_page, None, 500), zone="03", year=2026)
    partial_page = {"total_count": 250, records_key: [{}], "paging": {"isLast": False}}
    inputs.responses(
        source,
        (first_page, partial_page),
        (first_page, {}),
        (100, partial_page),
        (150, partial_page),
        zone="04",
    )
    later_log = {"log": "api_later_responses"}
    inputs.complete_run(
        source,
        *_generate_dirty_records(source, Random(3), 0.1),
        *edge_cases,
        zone="01",
        run=JUNE,
        **later_log,
    )
    inputs.complete_run(source, geo_record, zone="01", run=JUNE, year=2023, **later_log)
    inputs.complete_run(source, geo_record, zone="01", run=MAY, **later_log)
    inputs.responses(
        source,
        (0, partial_page),
        (2, partial_page),
        (100, {}),
        (200, "{"),
        zone="04",
        **later_log,
    )


def _add_files(inputs: InputTables, source: str, rng: Random) -> None:
    def generate_json_lines(line_ending: str) -> str:
        return "".join(
            as_text(record) + line_ending
            for record in _generate_dirty_records(source, rng, 0.05)
        )

    files = [
        ("current/a.json", _generate_dirty_records(source, rng, 0.05)),
        ("current/a.json", _generate_dirty_records(source, rng, 0.01)),
        ("current/B.json", '[null, 7, "7", "{}", [], {"a": null}]'),
        (
            "current/c.json",
            json.dumps(_generate_dirty_records(source, rng, 0.1), indent=1),
        ),
        ("current/d.json.gz", generate_json_lines("\r\n\r\n")),
        ("current/deep/e.json", generate_json_lines("\n") + "[1]\n 2 \n"),
        (
            "current/f.json",
            json.dumps(next(_generate_clean_records(source, rng)), indent=1),
        ),
        (
            "current/g.json",
            generate_json_lines("\n") + "{\n" + generate_json_lines("\n"),
        ),
        ("current/h.json", as_text(_generate_dirty_records(source, rng, 0.05))[:-9]),
        ("current/i.json", " \n"),
        ("current/j.json", "[]"),
        ("current/k.json", "[{}] [{}]"),
        ("current/l.JSON", [{}]),
        ("current/.keep", ""),
        ("archive/a.json", [{}]),
    ]
    for name, content in files:
        file_id = inputs.file(
            f"raw/{source}/{name}", content, minutes_late=rng.choice((0, 0, -46_000, 5))
        )
        for message_offset in rng.choice(([], [0], [0], [0, 0, 1])):
            inputs.notice(
                file_id,
                2 * file_id + message_offset,
                rng.choice((0.25, 90_000)),
                f"raw/{source}/{name}",
            )
