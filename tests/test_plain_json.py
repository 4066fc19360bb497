"""Test that the JSON fast paths match Spark's parser. All inputs, including the malformed ones, are synthetic."""

import json

from pyspark.sql.functions import col, transform

from bassin.functions.json_text import (
    serialize_elements,
    quote_decimals,
    numbers_restored,
    with_parsed_json,
    drop_json_keys,
)
from bassin.functions.plain_json import extract_member_records, extract_record_lines
from bassin.operators.frames import create_small_dataframe
from tests.support import census, offer


def test_record_extraction_matches_spark_parser_or_falls_back(spark):
    records = [
        offer(),
        census(people=0.5),
        {"drop": [[1.5, {"a": "]"}]], "b": {"drop": 1}},
        {"drop": 1},
        {},
    ]
    records += [
        {'é "k" ': 'a "},{" \\ \\u00e9 \n\t \u2028 \x80 \uffff'},
        None,
        7,
        " {x",
        [1, [], {}],
        True,
    ]
    supported = [
        json.dumps(records),
        json.dumps(records, ensure_ascii=False, indent=1),
        "[ ]",
    ]
    supported += [
        '[{"a": 1.50, "a": -0.0, "b": 2E+3, "c": 123456789012345678901234567890}]'
    ]
    unsupported = [
        '["\\/"]',
        '["\\u0041"]',
        '["\\u001f"]',
        '["😀"]',
        '["\\ud83d"]',
        "[-0]",
        "null",
        '[1], "results": [2]',
    ]
    bodies = [
        f'{{"other": {{"results": [0]}}, "results" : {array}, "n": 1}}'
        for array in supported + unsupported
    ]
    bodies_df = create_small_dataframe(
        spark, zip(bodies[: len(supported)]), "body string"
    ).withColumn("text", quote_decimals("body"))
    elements = serialize_elements(col("answer.results"), col("text"), "results")
    parsed_df = with_parsed_json(
        bodies_df, "answer", "text", "struct<results: array<string>>"
    ).select(
        transform(elements, numbers_restored),
        transform(
            elements,
            lambda element: numbers_restored(drop_json_keys(element, ["drop"])),
        ),
    )
    for dropped_keys, parsed_pages in zip(([], ["drop"]), zip(*parsed_df.collect())):
        expected = [[record.encode() for record in page] for page in parsed_pages] + [
            None
        ] * len(unsupported)
        assert [
            extract_member_records(body.encode(), "results", dropped_keys)
            for body in bodies
        ] == expected


def test_only_valid_compact_lines_skip_parsing():
    records = [offer(), census(people=0.5), {"a": ['",\n', None, -1]}, {}]
    lines = [
        json.dumps(record, ensure_ascii=False, separators=(",", ":"))
        for record in records
    ]
    unsupported = [
        '{"a": 1}',
        '{"a":01}',
        '{"a":-0}',
        '{"a":1,}',
        '{"a":"\\u00e9"}',
        '{"a":"\t"}',
        '{"a":"😀"}',
        "{",
        "",
        "{}{}",
    ]
    valid_doc, *fallback_docs = (
        "[\n" + ",\n".join(doc_lines) + "\n]\n"
        for doc_lines in [lines, *([*lines, line] for line in unsupported)]
    )
    fallback_docs += [
        None,
        "",
        "[]\n",
        valid_doc[:-2],
        valid_doc + "]",
        valid_doc.replace(",\n", "\n"),
    ]
    assert extract_record_lines([valid_doc, *fallback_docs]) == ["\n".join(lines)] + [
        None
    ] * len(fallback_docs)
