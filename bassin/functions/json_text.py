"""Strict JSON parsing, with workarounds for four limitations of Spark's JSON parser.

Trailing content is ignored, so two concatenated records would parse as one. The input is therefore
*wrapped* as `{"": <text>, "<sentinel>": null}`, and is a single JSON value if the sentinel is
parsed as the second key. The sentinel is random, so the input cannot spoof it.

A syntax error inside a member is treated as a type mismatch, and parsing may continue. That member
becomes null, so input with a null member is validated again without extracting any members.

Reading a value as a string strips its quotes, so "7" and 7 are indistinguishable. Where that
matters, strings are first *marked* by inserting a space after every quote. All strings then start
with a space, which no other value does.

Numbers with a fraction or exponent are converted to doubles, which changes their formatting and
may lose precision. These numbers are therefore *quoted* before parsing and restored afterwards.
"""

from collections.abc import Callable, Iterable
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    concat,
    concat_ws,
    exists,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    to_json,
    transform,
    when,
    zip_with,
)

from bassin.functions.columns import ColumnOrName
from bassin.operators.frames import with_column_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = token_hex(8)

# Anchored at the previous match. Group 1 skips non-decimal content, including entire strings; group 2 is the decimal.
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
)
_NUMBER_MARKER = f"<{_SENTINEL}>"


def with_parsed_json(
    df: DataFrame,
    output_col: str,
    text: ColumnOrName,
    schema: str,
    is_whole: Callable[[Column], Column] = isnotnull,
) -> DataFrame:
    """Add a column with `text` parsed as `schema`, or null if it is not exactly one JSON value of that type.

    Members with a mismatched type become null, except string members, which accept any value as text.
    `is_whole` checks whether a parsed object has all expected members and can skip revalidation.
    """
    wrapped_df = df.withColumn("_frame", _parse_wrapped_json(text, schema))
    value = _unwrap_value("_frame")
    is_valid = _has_sentinel("_frame") & (
        is_whole(value) | isnotnull(json_object_keys(text))
    )
    return with_column_once(wrapped_df, output_col, when(is_valid, value)).drop(
        "_frame"
    )


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one JSON value. Objects, the common case, are validated without copying."""
    return is_object(text) | _has_sentinel(_parse_wrapped_json(text, "string"))


def is_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one JSON object."""
    parsed_once = array(_parse_wrapped_json(text, "struct<_: string>"))
    return exists(
        parsed_once,
        lambda wrapper: _has_sentinel(wrapper) & isnotnull(_unwrap_value(wrapper)),
    )


def serialize_elements(
    elements: Column, text: Column, member: str | None = None
) -> Column:
    """The JSON text of `elements`, which were parsed as array<string> from `text` or from its `member`.

    The text is parsed again only if some element might have been a string.
    """
    look_like_objects = forall(
        elements, lambda element: isnull(element) | element.startswith('{"')
    )
    may_contain_quoted_object = text.contains("{\\") | text.contains("\\u007")
    if member is None:
        marked = from_json(_mark_strings(text), "array<string>")
    else:
        marked = from_json(_mark_strings(text), f"` {member}` array<string>")[
            f" {member}"
        ]
    marked_if_ambiguous = when(
        ~look_like_objects | may_contain_quoted_object, marked
    ).otherwise(array())
    return zip_with(elements, marked_if_ambiguous, _as_json)


def drop_json_keys(element: Column, keys: Iterable[str]) -> Column:
    """Drop top-level keys from an element returned by `serialize_elements`, preserving the other members' order and types."""
    members = map_entries(from_json(_mark_strings(element), "map<string, string>"))
    retained_members = F.filter(
        members, lambda member: ~member.key.isin([f" {key}" for key in keys])
    )
    serialized = transform(
        retained_members,
        lambda pair: concat_ws(
            ":", _to_json_string(pair.key), _as_json(pair.value, pair.value)
        ),
    )
    unmarked = replace(array_join(serialized, ","), lit('" '), lit('"'))
    return when(
        element.startswith("{"), concat(lit("{"), unmarked, lit("}"))
    ).otherwise(element)


def quote_decimals(text: ColumnOrName) -> Column:
    """Wrap decimal literals in strings to preserve them during parsing. Does not change whether the JSON is valid."""
    return regexp_replace(
        text, _NEXT_DECIMAL_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )


def numbers_restored(text: Column) -> Column:
    """Restore the original numeric literals in JSON extracted from the output of `quote_decimals`."""
    return replace(replace(text, lit(f'"{_NUMBER_MARKER}')), lit(f'{_NUMBER_MARKER}"'))


def restore_member_sql(member: str) -> str:
    """Build SQL to restore numeric literals in a member parsed as a string, where a scalar number has already lost its quotes."""
    return f"""replace(replace(replace({member}, '"{_NUMBER_MARKER}'), '{_NUMBER_MARKER}"'), '{_NUMBER_MARKER}')"""


def key_count(text: ColumnOrName) -> Column:
    """Count the distinct top-level keys of a valid JSON value, or return null if it is not an object."""
    return array_size(array_distinct(json_object_keys(text)))


def _parse_wrapped_json(text: ColumnOrName, schema: str) -> Column:
    wrapped = concat(lit('{"":'), text, lit(f',"{_SENTINEL}":null}}'))
    return from_json(wrapped, f"map<string, {schema}>", _STRICT_JSON_OPTIONS)


def _has_sentinel(wrapper: ColumnOrName) -> Column:
    return get(map_keys(wrapper), 1).eqNullSafe(_SENTINEL)


def _unwrap_value(wrapper: ColumnOrName) -> Column:
    return get(map_values(wrapper), 0)


def _mark_strings(text: Column) -> Column:
    return replace(text, lit('"'), lit('" '))


def _to_json_string(text: Column) -> Column:
    return to_json(text.cast("variant"))


def _as_json(value: Column, marked: Column) -> Column:
    return when(marked.startswith(" "), _to_json_string(value)).otherwise(
        coalesce(value, lit("null"))
    )
