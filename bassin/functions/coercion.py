"""Coerce JSON fields to their column types. Invalid values become null.

Most values can be cast directly from the first parse. A record is reparsed with all fields as strings
only if a value is ambiguous, such as a quoted number or one that may have lost precision as a double.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from bassin.datasets import Field, FieldType
from bassin.functions.json_text import restore_member_sql

PARSE_TYPES = {
    FieldType.TEXT: "string",
    FieldType.MONTH: "string",
    FieldType.DECIMAL: "double",
    FieldType.WHOLE: "double",
}

_PLAIN_NUMBER_PATTERN = r"r'^-?\d+(\.\d+)?\z'"

# `value` is the field from the first parse, and `text` is its original source text.
_UNAMBIGUOUS_SQL_TEMPLATES = {
    FieldType.TEXT: "{value} IS NULL OR NOT (contains({value}, '.') OR contains({value}, 'Infinity'))",
    FieldType.MONTH: "true",
    FieldType.DECIMAL: "abs({value}) < double('inf')",
    FieldType.WHOLE: "abs({value}) < 1e15 AND abs({value} % 1) != 0.5D",
}
_COERCION_SQL_TEMPLATES = {
    FieldType.TEXT: "CASE WHEN {text} IS NOT NULL AND {value} != '' THEN {restored} WHEN {value} != '' THEN {value} END",
    FieldType.MONTH: """
        CASE WHEN octet_length({value}) = 7 AND substr({value}, 5, 1) = '-' AND {value} >= '0001'
             THEN try_cast({value} || '-01' AS DATE) END""",
    FieldType.DECIMAL: """
        CASE WHEN {is_certain} THEN {value}
             WHEN {text} RLIKE {plain} AND abs(try_cast({text} AS DOUBLE)) < double('inf')
             THEN try_cast({text} AS DOUBLE) END""",
    FieldType.WHOLE: """
        CASE WHEN {is_certain} THEN bigint(rint({value}))
             WHEN {value} IS NOT NULL OR {text} RLIKE {plain}
             THEN try_cast(try_cast({restored} AS DECIMAL(19, 0)) AS BIGINT) END""",
}


def is_ambiguous(fields: Iterable[Field], parsed_col: str) -> Column:
    """Check whether any field of the struct `parsed_col` needs reparsing. False for a null struct (an invalid record)."""
    all_unambiguous = " AND ".join(
        f"({_is_unambiguous_sql(field, parsed_col)})" for field in fields
    )
    return expr(f"{parsed_col} IS NOT NULL AND ({all_unambiguous}) IS NOT TRUE")


def coerce_field(field: Field, parsed_col: str, text_col: str) -> Column:
    """Cast a field to its type. For ambiguous records, the struct `text_col` holds string fields with numeric literals preserved."""
    value = f"{parsed_col}.{field.path}"
    text = f"{text_col}.{field.path}"
    params = {
        "restored": restore_member_sql(text),
        "is_certain": _is_unambiguous_sql(field, parsed_col),
        "plain": _PLAIN_NUMBER_PATTERN,
    }
    return expr(
        _COERCION_SQL_TEMPLATES[field.kind].format(value=value, text=text, **params)
    )


def _is_unambiguous_sql(field: Field, parsed_col: str) -> str:
    return _UNAMBIGUOUS_SQL_TEMPLATES[field.kind].format(
        value=f"{parsed_col}.{field.path}"
    )
