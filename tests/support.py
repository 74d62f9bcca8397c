"""Helpers for building small tables and comparing results."""

import inspect
import json
import math
from collections.abc import Callable
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourbook.sources.schemas import ALL_SCHEMAS
from hourbook.sources.storage import Folder

_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_arrow_table(schema: StructType, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    Missing values become null. Dates and decimals may be given as strings.
    """

    def parse_value(field, value):
        parser = _PARSERS.get(field.dataType.typeName())
        return parser(str(value)) if parser and value is not None else value

    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    assert all(set(record) <= set(schema.names) for record in records)
    return pa.Table.from_pylist(
        [
            {f.name: parse_value(f, record.get(f.name)) for f in schema}
            for record in records
        ],
        to_arrow_schema(schema),
    )


def make_df(spark: SparkSession, schema: str | StructType, rows: list) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def tables(spark: SparkSession, **rows_by_table: list) -> dict[str, DataFrame]:
    """Build an in-memory source that maps each table name to a DataFrame of the given rows."""
    return {
        name: make_df(spark, ALL_SCHEMAS[name], rows)
        for name, rows in rows_by_table.items()
    }


def append_source_file(source: Path, table_name: str, rows: list | pa.Table) -> None:
    """Append a Parquet part file to a table in the source directory."""
    folder = source / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(ALL_SCHEMAS[table_name], rows)
    )
    part_path = folder / f"part-{len(list(folder.iterdir()))}.parquet"
    # Write then rename so a running stream never reads a partial file. Spark ignores "_" files.
    pq.write_table(table, folder / "_arriving")
    (folder / "_arriving").rename(part_path)


def stored(spark: SparkSession, output: Path | str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{output}/{table_name}.parquet")


def read_json_lines(folder: Path) -> list[dict]:
    lines = (
        line
        for file in folder.glob("*.json")
        for line in file.read_bytes().splitlines()
    )
    return list(map(json.loads, lines))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(_plain, selected_df.collect()), key=_sort_key)


@contextmanager
def crash_before_marking(
    monkeypatch: pytest.MonkeyPatch, marker: str, occurrence: int = 1
):
    """Simulate a crash just before a table writes the marker, and assert that the block raises."""
    original_mark, seen_markers = Folder.mark, []

    def mark_or_raise(folder: Folder, name: str) -> None:
        seen_markers.append(name)
        if name == marker and seen_markers.count(marker) == occurrence:
            raise OSError("made-up crash")
        original_mark(folder, name)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(Folder, "mark", mark_or_raise)
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written across its plan."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = (node.children().apply(i) for i in range(node.children().size()))
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(sum_shuffle_records, children)
        )

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return sum_shuffle_records(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


def read_records(source: str, table_name: str) -> list[SimpleNamespace]:
    """Read a source table as plain objects, for computing expected job results by brute force."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{source}/{table_name}.parquet").to_pylist()
    ]


def get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def run_sql(source: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the source tables and return the column names and sorted rows."""
    with duckdb.connect() as conn:
        for path in Path(source).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        result = conn.execute(query)
        column_names = [column[0] for column in result.description]
        return column_names, sorted(map(_plain, result.fetchall()), key=_sort_key)


def assert_matches_sql(result_df: DataFrame, job: Callable, source: str) -> int:
    """Assert that a result matches the job's reference SQL, and return the row count.

    The query may omit randomly generated or estimated columns only if it starts with "-- Without".
    """
    query = get_sql_path(job).read_text(encoding="utf-8")
    column_names, expected = run_sql(source, query)
    is_partial = query.startswith("-- Without")
    assert [
        name for name in result_df.columns if name in column_names or not is_partial
    ] == column_names
    assert_same(collect_sorted(result_df, *column_names), expected)
    return len(expected)


def assert_same(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted lists of rows are equal, within floating-point tolerance."""
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    return (0, 0) if value is None else (1, value)
