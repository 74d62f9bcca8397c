"""Read the firm's tables from a SQLite file in parallel, partitioned by rowid range.

The file must be available at the same path on every executor, e.g. on a shared mount. Its table
and column names are CamelCase (``ProjectTeam.StartDate``), except for the overrides listed here.
"""

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hourbook.operators.frames import conform_to_schema
from hourbook.sources.schemas import SCHEMAS

_TABLE_NAMES = {
    "title_history": "Consultant_Title_History",
    "billing_rate": "ProjectBillingRate",
    "timesheet": "Consultant_Deliverable",
    "project_document": "ProjectCustomData",
}
_COLUMN_NAMES = {
    "consultant": {"unit_code": "BusinessUnitID"},
    "title_history": {"history_id": "ID", "title_level": "TitleID"},
    "project": {
        "unit_code": "UnitID",
        "project_name": "Name",
        "project_type": "Type",
        "project_status": "Status",
    },
    "project_team": {"assignment_id": "ID", "team_role": "Role"},
    "deliverable": {"deliverable_name": "Name"},
    "billing_rate": {"title_level": "TitleID", "hourly_rate": "Rate"},
    "timesheet": {"timesheet_id": "ID", "work_date": "Date", "hours_worked": "Hours"},
    "project_expense": {"expense_id": "ProjectExpenseID", "expense_date": "Date"},
}
_ROWS_PER_ARROW_BATCH = 20_000


def read_sqlite_source(
    spark: SparkSession, path: str, rows_per_task: int = 1_000_000
) -> dict[str, DataFrame]:
    """Return the firm's tables found in the file, usable as a source for any batch job.

    Missing columns are filled with nulls, except that a missing timesheet ``recorded_at`` column
    falls back to the work date.
    """
    db_uri = f"{Path(path).resolve(strict=True).as_uri()}?mode=ro"
    tables = {}
    with closing(sqlite3.connect(db_uri, uri=True)) as conn:
        for table_name, schema in SCHEMAS.items():
            sqlite_table = _TABLE_NAMES.get(table_name, table_name.replace("_", ""))
            columns = _resolve_column_names(conn, table_name, sqlite_table)
            if columns:
                bounds_query = (
                    f'SELECT min(rowid), max(rowid), count(*) FROM "{sqlite_table}"'
                )
                min_rowid, max_rowid, row_count = (
                    n or 0 for n in conn.execute(bounds_query).fetchone()
                )
                num_tasks = row_count // rows_per_task + 1
                range_starts = range(
                    min_rowid, max_rowid + 1, (max_rowid - min_rowid) // num_tasks + 1
                )
                tables[table_name] = conform_to_schema(
                    _read_ranges(spark, db_uri, sqlite_table, columns, range_starts),
                    schema,
                )
    return tables


def _resolve_column_names(
    conn: sqlite3.Connection, table_name: str, sqlite_table: str
) -> dict[str, str]:
    """Map schema columns to existing SQLite columns, whose names are case-insensitive."""
    sqlite_columns = {
        column[1].lower()
        for column in conn.execute(f'PRAGMA table_info("{sqlite_table}")')
    }
    mapping = {column: column.replace("_", "") for column in SCHEMAS[table_name].names}
    mapping |= _COLUMN_NAMES.get(table_name, {})
    if table_name == "timesheet" and mapping["recorded_at"] not in sqlite_columns:
        mapping["recorded_at"] = mapping["work_date"]
    return {
        target: source
        for target, source in mapping.items()
        if source.lower() in sqlite_columns
    }


def _read_ranges(
    spark: SparkSession,
    db_uri: str,
    sqlite_table: str,
    columns: dict[str, str],
    range_starts: range,
) -> DataFrame:
    """Read one rowid range per task, casting to text because a SQLite column may mix types."""
    select_list = ", ".join(f'CAST("{column}" AS TEXT)' for column in columns.values())
    query = f'SELECT {select_list} FROM "{sqlite_table}" WHERE rowid BETWEEN ? AND ?'

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(db_uri, uri=True)) as conn:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                cursor = conn.execute(query, (start, start + range_starts.step - 1))
                while rows := cursor.fetchmany(_ROWS_PER_ARROW_BATCH):
                    arrays = [pa.array(values, pa.string()) for values in zip(*rows)]
                    yield pa.record_batch(arrays, names=list(columns))

    ranges_df = spark.range(
        range_starts.start,
        range_starts.stop,
        range_starts.step,
        numPartitions=len(range_starts),
    )
    return ranges_df.mapInArrow(
        fetch_batches, ", ".join(f"{column} string" for column in columns)
    )
