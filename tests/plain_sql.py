"""Build the DuckDB reference queries that the tests compare Spark job results against.

Each statement is stored in `<package>/sql/<name>.sql`, next to the code it reimplements. It can
reference other statements by name, as if they were tables, and use two macros:

    {{whole nb_alloc}}                          extract a typed field from the JSON column `doc`
    {{mart_imbalance with stg_offers=other}}    inline a statement as a subquery with table overrides
"""

import re
from collections.abc import Mapping
from pathlib import Path

import bassin

SQL_FILES = {
    file.stem: file for file in sorted(Path(bassin.__file__).parent.glob("*/sql/*.sql"))
}

_EXTRACT_TEXT_SQL = "json_extract_string(doc, '$.{0}')"
_IS_NUMBER_SQL = rf"json_type(doc, '$.{{0}}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR {_EXTRACT_TEXT_SQL} SIMILAR TO '-?\d+(\.\d+)?'"
_FIELD_SQL_BY_TYPE = {
    "text": f"nullif({_EXTRACT_TEXT_SQL}, '')",
    "decimal": f"CASE WHEN {_IS_NUMBER_SQL} THEN try_cast({_EXTRACT_TEXT_SQL} AS DOUBLE) END",
    "whole": f"CASE WHEN {_IS_NUMBER_SQL} THEN try_cast(round(try_cast({_EXTRACT_TEXT_SQL} AS DECIMAL(38, 15))) AS BIGINT) END",
    "month": rf"CASE WHEN {_EXTRACT_TEXT_SQL} SIMILAR TO '\d\d\d\d-\d\d' THEN try_cast({_EXTRACT_TEXT_SQL} || '-01' AS DATE) END",
}


def build_query(name: str) -> str:
    """Return the named statement as a single query over the input tables."""
    return expand_query(f"SELECT * FROM {name}")


def expand_query(query: str, table_overrides: Mapping[str, str] | None = None) -> str:
    """Expand macros in `query` and prepend referenced statements as CTEs, applying `table_overrides` throughout."""
    ctes: dict[str, str] = {}

    def resolve_table(match: re.Match) -> str:
        name = (table_overrides or {}).get(match[2], match[2])
        if name in SQL_FILES and name not in ctes:
            ctes[name] = render_sql(SQL_FILES[name].read_text(encoding="utf-8"))
        return f"{match[1]} {name}"

    def expand_subquery(match: re.Match) -> str:
        return f"({expand_query(f'SELECT * FROM {match[1]}', dict(override.split('=') for override in match[2].split()))})"

    def render_sql(sql: str) -> str:
        sql = re.sub(r"\b(FROM|JOIN) (\w+)", resolve_table, sql)
        sql = re.sub(r"\{\{(\w+) with ([^}]+)}}", expand_subquery, sql)
        return re.sub(
            r"\{\{(\w+) ([\w.]+)}}",
            lambda match: _FIELD_SQL_BY_TYPE[match[1]].format(match[2]),
            sql,
        )

    body = render_sql(query)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body}\n)" if ctes else body
