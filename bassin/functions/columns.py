"""Small column helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def case_when(column: ColumnOrName, cases: Mapping[str, object]) -> Column:
    """Build a CASE expression mapping column values to results. Chain `.otherwise(...)` for a non-null default."""
    column = as_column(column)
    (first_value, first_result), *remaining_cases = cases.items()
    case_expr = when(column == first_value, first_result)
    for value, result in remaining_cases:
        case_expr = case_expr.when(column == value, result)
    return case_expr


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return coalesce(*names, lit(None).cast("string"))


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct containing the columns that sorts by each in ascending order, nulls last."""
    return struct(
        *(part for name in columns for part in (isnull(name).alias(f"no_{name}"), name))
    )


def sql_literal(text: str) -> str:
    """Quote the text as a SQL string literal, escaping single quotes and backslashes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
