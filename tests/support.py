"""Test input builders and DataFrame comparison helpers. All records are synthetic."""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from bassin.sources.tables import SCHEMAS
from bassin.vocabulary import COLLECTED_OFFERS, JOB_TYPES
from tests.plain_sql import expand_query

NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)
APRIL = date(2025, 4, 1)
MAY = date(2025, 5, 1)
JUNE = date(2025, 6, 1)
LANDED_AT = datetime(2025, 2, 1, 0, 10)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def benefit(code="001", month="2024-01", claimants=100, **fields) -> dict:
    names = {"departement": f"Territory {code}", "region": "North"}
    return {
        "annee_mois": month,
        "code_departement": code,
        "nb_alloc": claimants,
        "nb_indemnises": 1,
        **names,
        **fields,
    }


def offer(code="001", month="2024-01", offers=10, **fields) -> dict:
    return {
        "date": month,
        "code_departement": code,
        "departement": f"Territory {code}",
        "code_region": "01",
        "region": "North",
        "type_de_donnees": "Brutes",
        "type_d_offre_d_emploi": COLLECTED_OFFERS,
        "type_d_emploi": JOB_TYPES[0],
        "qualification": "Skilled",
        "nombre_d_offres_d_emploi": offers,
        **fields,
    }


def jobseeker(category="A", month="2024-01", people=10, **fields) -> dict:
    return {
        "date": month,
        "champ": "North",
        "type_de_donnees": "Brutes",
        "categorie": category,
        "age_detaille": "Young",
        "nombre_de_demandeurs_d_emploi": people,
        **fields,
    }


def census(
    code="001", year="2024", people=1000, age="Y25T54", sex="_T", measure="POP"
) -> dict:
    return {
        "dimensions": {
            "GEO": code,
            "TIME_PERIOD": year,
            "RP_MEASURE": measure,
            "SEX": sex,
            "AGE": age,
        },
        "measures": {"OBS_VALUE_NIVEAU": {"value": people}},
    }


def format_month(month_offset: int, first_year: int = 2021) -> str:
    return f"{first_year + month_offset // 12}-{month_offset % 12 + 1:02d}"


def as_text(value) -> str | None:
    """Serialize a value to JSON, returning strings and None unchanged."""
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, ensure_ascii=False)
    )


class InputTables:
    """Input tables stored as Parquet directories. Each write appends one file, and IDs increase in call order."""

    def __init__(self, folder: Path):
        self.dir = str(folder)
        self._ids = count(1)
        for table_name in SCHEMAS:
            (folder / f"{table_name}.parquet").mkdir(parents=True)
            self.add(table_name, [])

    def add(self, table_name: str, rows: Iterable[Sequence]) -> None:
        columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(
            table, f"{self.dir}/{table_name}.parquet/part-{next(self._ids):06d}.parquet"
        )

    def raw(
        self,
        source: str,
        *records,
        snapshot: date = JANUARY,
        hours_late: float = 1,
        file: str = "a.json",
    ) -> None:
        loaded_at = datetime.combine(snapshot, time()) + timedelta(hours=hours_late)
        self.add(
            f"{source}_raw",
            [
                (next(self._ids), file, loaded_at, as_text(record), snapshot)
                for record in records
            ],
        )

    def responses(
        self,
        source: str,
        *attempts: tuple,
        zone="01",
        run=APRIL,
        year=2024,
        log="api_responses",
    ) -> None:
        """Log API attempts given as (page, body) or (page, body, status); page is "probe", an offset or a page number."""
        rows, attempt_counts = [], Counter()
        for page, body, *status in attempts:
            attempt_counts[page] += 1
            response = (
                attempt_counts[page],
                *(status or [200]),
                LANDED_AT,
                as_text(body),
            )
            rows.append(
                (
                    next(self._ids),
                    source,
                    zone,
                    run,
                    year,
                    *_request(source, page),
                    *response,
                )
            )
        self.add(log, rows)

    def complete_run(self, source: str, *records, **run) -> None:
        """Log the API responses of a run that fetches these records without retries."""
        if source == "population":
            self.responses(
                source,
                (1, {"observations": records, "paging": {"isLast": True}}),
                **run,
            )
            return
        pages = [
            (offset, {"results": records[offset : offset + 100]})
            for offset in range(0, len(records), 100)
        ]
        self.responses(source, ("probe", {"total_count": len(records)}), *pages, **run)

    def file(self, path: str, content, minutes_late: int = 0) -> int:
        file_id = next(self._ids)
        self.add(
            "landed_files",
            [
                (
                    file_id,
                    path,
                    LANDED_AT + timedelta(minutes=minutes_late),
                    as_text(content),
                )
            ],
        )
        return file_id

    def notice(
        self,
        file_id: int,
        message_id: int,
        seconds_late: float = 1,
        path: str = "unused",
    ) -> None:
        self.add(
            "file_notices",
            [
                (
                    message_id,
                    file_id,
                    path,
                    LANDED_AT,
                    LANDED_AT + timedelta(seconds=seconds_late),
                )
            ],
        )


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query that can select from the input tables and the reference SQL statements."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(expand_query(query)).to_arrow_table()


def rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted row tuples, nulls first."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    values = [table[column].to_pylist() for column in columns or table.column_names]
    return sorted(zip(*values), key=lambda row: [_sort_key(value) for value in row])


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order, JSON formatting and floating-point error."""
    actual, expected = (_normalize_table(df) for df in (actual, expected))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        rows(actual, *sort_columns), rows(expected, *sort_columns)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{sort_columns}\n   got {actual_row}\nwanted {expected_row}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, data_dir: str, query_name: str
) -> None:
    assert_frames_equal(actual, query_duckdb(data_dir, f"SELECT * FROM {query_name}"))


def files_under(folder: Path | str) -> dict[str, int]:
    """Return the modification time of every file under the folder, keyed by path."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


@contextmanager
def stopping_at(
    owner: object, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Simulate a process crash at the first call to `method` that satisfies `when`, and assert that the block raises."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise OSError("stopped for the test")
        return original(*args, **kwargs)

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def _request(source: str, page: str | int) -> tuple:
    """Return the pagination parameters as (page_limit, page_offset, page_number)."""
    if source == "population":
        return 1000, None, page
    return (1, 0, None) if page == "probe" else (100, page, None)


def _normalize_table(df: DataFrame | pa.Table) -> pa.Table:
    table = df if isinstance(df, pa.Table) else df.toArrow()
    if "record_json" not in table.column_names:
        return table
    normalized = [
        json.dumps(json.loads(text), sort_keys=True)
        for text in table["record_json"].to_pylist()
    ]
    return table.set_column(
        table.column_names.index("record_json"),
        "record_json",
        pa.array(normalized, pa.string()),
    )


def _sort_key(value) -> tuple:
    return (
        value is not None,
        float(f"{value:.9g}") if isinstance(value, float) else value,
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
