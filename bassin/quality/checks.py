"""Data quality check types. A check selects its failing rows, and passes when there are none.

As in SQL, a null fails only a not-null check.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lag,
    lit,
    struct,
    try_sum,
    when,
    zeroifnull,
)

from bassin.functions.periods import calendar_months_between


class Check(ABC):
    name: str
    column: str

    @abstractmethod
    def failing_rows(self, rows: DataFrame) -> DataFrame:
        """Return one row per failure."""


@dataclass(frozen=True)
class RowCheck(Check):
    """Fails once per row that matches the SQL predicate `is_wrong`."""

    name: str
    column: str
    is_wrong: str

    def violation(self) -> Column:
        return expr(self.is_wrong)

    def failing_rows(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.violation())


def not_null(*columns: str) -> list[RowCheck]:
    return [RowCheck("not_null", column, f"{column} IS NULL") for column in columns]


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Fails once per distinct value not in `values`, and reports its row count."""

    name = "accepted_values"
    column: str
    values: tuple[str, ...]

    def violation(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def refused_value(self) -> Column:
        return when(self.violation(), col(self.column))

    def failing_rows(self, rows: DataFrame) -> DataFrame:
        return count_rejected_values(rows, [self])


@dataclass(frozen=True)
class Unique(Check):
    """Fails once per duplicated value."""

    name = "unique"
    column: str

    def failing_rows(self, rows: DataFrame) -> DataFrame:
        return count_rows_per_key(rows, [self.column]).filter("n_records > 1")


@dataclass(frozen=True)
class Coverage(Check):
    """Fails once if the column has fewer than `minimum` distinct values."""

    name = "coverage"
    column: str
    minimum: int

    def verdict(self, rows: DataFrame) -> DataFrame:
        n_distinct = count_distinct(self.column)
        minimum = lit(self.minimum)
        return rows.agg(
            n_distinct.alias("found"),
            minimum.alias("minimum"),
            (n_distinct >= minimum).alias("passed"),
        )

    def failing_rows(self, rows: DataFrame) -> DataFrame:
        return self.verdict(rows).filter("NOT passed")


@dataclass(frozen=True)
class NoMonthGaps(Check):
    """Fails once per month that follows a gap in a `series`."""

    name = "month_gaps"
    column: str
    series: str

    def failing_rows(self, rows: DataFrame) -> DataFrame:
        return (
            rows.select(self.series, self.column)
            .dropna(subset=self.column)
            .distinct()
            .withColumn(
                "mois_precedent",
                lag(self.column).over(
                    Window.partitionBy(self.series).orderBy(self.column)
                ),
            )
            .withColumn(
                "missing_months",
                calendar_months_between("mois_precedent", self.column) - 1,
            )
            .filter("missing_months > 0")
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Fails once per foreign key value missing from the single-column `parents` table, and reports its row count."""

    name = "relationships"
    column: str
    parents: DataFrame

    def failing_rows(self, rows: DataFrame) -> DataFrame:
        key_counts = count_rows_per_key(rows, [self.column]).withColumnRenamed(
            self.column, "missing_code"
        )
        return key_counts.join(
            self.parents.toDF("missing_code"), "missing_code", "left_anti"
        )


def audit(
    rows: DataFrame, checks: Sequence[Check], control: str | None = None
) -> DataFrame:
    """Return one row with `row_count`, the sum of the `control` column, and each check's failure count in `results`.

    Row checks and accepted-values checks share one pass, in which all rows without a rejected value
    fall into one group. A table without accepted-values checks is grouped by its unique key instead,
    so the same pass covers the checks on that key. Every other check scans only its own columns.
    """
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    rejected = [
        check.refused_value().alias(check.column)
        for check in checks
        if isinstance(check, AcceptedValues)
    ]
    key = (
        []
        if rejected
        else [check.column for check in checks if isinstance(check, Unique)][:1]
    )
    grouped_df = rows.groupBy(*rejected, *key).agg(
        count("*").alias("row_count"),
        try_sum(control or lit(None)).alias("control_total"),
        *(
            count_if(check.violation()).alias(f"{check.name}_{check.column}")
            for check in row_checks
        ),
    )

    def build_check_result(check: Check) -> Column:
        if isinstance(check, RowCheck):
            failures = zeroifnull(F.sum(f"{check.name}_{check.column}"))
        elif isinstance(check, AcceptedValues):
            failures = count_distinct(check.column)
        elif isinstance(check, Unique) and check.column in key:
            failures = count_if(isnotnull(check.column) & (col("row_count") > 1))
        elif isinstance(check, Coverage) and check.column in key:
            failures = (count(check.column) < check.minimum).cast("bigint")
        else:
            failures = check.failing_rows(rows).agg(count("*")).scalar()
        name = lit(check.name)
        column = lit(check.column)
        return struct(
            name.alias("check_name"),
            column.alias("column_name"),
            failures.alias("failures"),
        )

    return grouped_df.agg(
        zeroifnull(F.sum("row_count")).alias("row_count"),
        try_sum("control_total").alias("control_total"),
        array(*map(build_check_result, checks)).alias("results"),
    )


def count_rejected_values(
    rows: DataFrame, checks: Sequence[AcceptedValues]
) -> DataFrame:
    """Count the rows per column and rejected value for all `checks` in one pass."""
    return (
        rows.select(*(check.refused_value().alias(check.column) for check in checks))
        .unpivot([], None, "column_name", "value_field")
        .filter("value_field IS NOT NULL")
        .groupBy("column_name", "value_field")
        .agg(count("*").alias("n_records"))
    )


def count_rows_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the rows per key, ignoring keys that contain a null."""
    return rows.dropna(subset=key).groupBy(*key).agg(count("*").alias("n_records"))


def key_summary(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row counting the distinct keys, the duplicated keys and the rows with a duplicated key."""
    is_duplicate = col("n_records") > 1
    return count_rows_per_key(rows, key).agg(
        count("*").alias("key_count"),
        count_if(is_duplicate).alias("failures"),
        zeroifnull(F.sum(when(is_duplicate, col("n_records")))).alias("failing_rows"),
    )
