"""Tests for row-level functions against Python's json and datetime modules. Malformed JSON inputs are synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, lit, transform

from bassin.functions import periods
from bassin.functions.arithmetic import array_median, percent_change, ratio
from bassin.functions.columns import sql_literal
from bassin.functions.json_text import (
    serialize_elements,
    is_json,
    is_object,
    key_count,
    quote_decimals,
    numbers_restored,
    with_parsed_json,
    drop_json_keys,
)
from bassin.operators.frames import create_small_dataframe

TRICKY_TEXT = st.text('ab é"\\{}[]:,\n😀', max_size=5) | st.sampled_from(
    ["drop", " drop", '{"a":1}', "null", "7"]
)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TRICKY_TEXT,
    lambda values: st.lists(values, max_size=3)
    | st.dictionaries(TRICKY_TEXT, values, max_size=4),
    max_leaves=8,
)


def evaluate_column(spark, column, values, data_type="string") -> list:
    return (
        create_small_dataframe(spark, [[value] for value in values], f"x {data_type}")
        .select(column)
        .toArrow()[0]
        .to_pylist()
    )


def test_json_validation_requires_exactly_one_well_formed_value(spark):
    valid = ["{}", ' {"a": [1]}\n', "[]", "7", '"x"', "null", "true", "[{}]"]
    invalid = [
        None,
        "",
        " ",
        "{",
        "{}{}",
        "{} {}",
        "{},{}",
        "{},",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        "07",
        "1,null",
    ]
    invalid += [
        "{},null]",
        "{}}",
        '{},"a":null}',
        '{},"":{}',
        '{"a": "\t"}',
        '{"a": 1,}',
        '{"a": "\\x"}',
    ]
    assert evaluate_column(spark, is_json("x"), valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)
    assert evaluate_column(spark, is_object("x"), valid + invalid) == [True] * 2 + [
        False
    ] * (len(valid + invalid) - 2)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(JSON_VALUES, min_size=30, max_size=40))
def test_json_array_elements_round_trip(spark, values):
    arrays = [[value] for value in values] + [values]
    json_strings = [
        json.dumps(array, ensure_ascii=index % 2 == 0)
        for index, array in enumerate(arrays)
    ]
    parsed_df = with_parsed_json(
        create_small_dataframe(spark, zip(json_strings), "x string"),
        "elements",
        "x",
        "array<string>",
    )
    elements = serialize_elements(col("elements"), col("x"))
    actual = parsed_df.select(
        elements, transform(elements, lambda element: drop_json_keys(element, ["drop"]))
    ).collect()
    for array, (serialized, pruned) in zip(arrays, actual):
        assert list(map(json.loads, serialized)) == array
        assert list(map(json.loads, pruned)) == [
            (
                {key: element[key] for key in element if key != "drop"}
                if isinstance(element, dict)
                else element
            )
            for element in array
        ]


def test_quote_decimals_does_not_repair_invalid_json_and_is_reversible(spark):
    valid = ["1.5", '[-0.0e-0, "1.5\\\\", 2E+3, true, "\\"7.0"]', '{"1.5": 1.5 }']
    valid.append(json.dumps(["x\n" * 99_999, *[1] * 99_999, 0.5]))
    invalid = [
        "{1.5: 2}",
        "[01.5]",
        "[1.]",
        "[1.5.5]",
        "[1e]",
        "[-.5]",
        "[1.5 2.5]",
        '["a" 1.5]',
        '["1.5]',
    ]
    assert evaluate_column(spark, is_json(quote_decimals("x")), valid + invalid) == [
        True
    ] * len(valid) + [False] * len(invalid)
    assert (
        evaluate_column(spark, numbers_restored(quote_decimals("x")), valid + invalid)
        == valid + invalid
    )


def test_key_count_is_null_for_non_objects(spark):
    assert evaluate_column(
        spark, key_count("x"), ['{"a": {"b": 1}, "c": null}', "{}", "[1]", '"a"']
    ) == [2, 0, None, None]


def test_period_labels_and_partition_paths_match_strftime(spark):
    timestamps = [
        datetime(2019, 12, 20) + timedelta(hours=23 * step) for step in range(3000)
    ]
    formats = {
        "hourly": "%Y%m%d_%H year=%Y/month=%m/day=%d/hour=%H",
        "daily": "%Y%m%d year=%Y/month=%m/day=%d",
        "weekly": "%Y_W%W year=%Y/week=%V",
        "monthly": "%Y%m year=%Y/month=%m",
        "quarterly": "%Y_Q{0} year=%Y/quarter=Q{0}",
        "yearly": "%Y year=%Y",
    }
    for frequency, date_format in formats.items():
        label_and_path = concat_ws(
            " ",
            periods.period_label("x", frequency),
            periods.period_partition_path("x", frequency),
        )
        expected = [
            timestamp.strftime(date_format).format((timestamp.month + 2) // 3)
            for timestamp in timestamps
        ]
        assert (
            evaluate_column(spark, label_and_path, timestamps, "timestamp_ntz")
            == expected
        )


def test_period_label_rejects_unknown_frequency():
    with pytest.raises(ValueError, match="fortnightly"):
        periods.period_label("x", "fortnightly")


def test_calendar_months_between_counts_month_boundaries(spark):
    dates = [date(2024, 2, 1), date(2024, 1, 1), date(2025, 1, 1), None]
    assert evaluate_column(
        spark,
        periods.calendar_months_between(lit(date(2024, 1, 31)), "x"),
        dates,
        "date",
    ) == [1, 0, 12, None]


def test_ratios_round_ties_away_from_zero(spark):
    assert evaluate_column(
        spark, ratio(lit(23), "x", 100, 2), [160, -160, 0, None], "bigint"
    ) == [14.38, -14.38, None, None]
    assert evaluate_column(
        spark, ratio("x", lit(200), decimals=2), [201, -201], "bigint"
    ) == [1.01, -1.01]
    assert evaluate_column(
        spark, percent_change("x", lit(-(2**62))), [2**62], "bigint"
    ) == [-200]


def test_array_median(spark):
    assert evaluate_column(
        spark, array_median("x"), [[], [3], [9, 1], [5, 9, 1]], "array<double>"
    ) == [None, 3, 5, 5]


def test_sql_literal_escapes_quotes_and_backslashes(spark):
    text = "moins d'1 mois \\ ''"
    assert spark.sql(f"SELECT {sql_literal(text)}").first()[0] == text
