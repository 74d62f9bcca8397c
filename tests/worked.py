"""Row builders and a job runner for tests with hand-calculated results."""

from collections.abc import Callable
from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from hourbook.sources.schemas import primary_key
from tests.support import collect_sorted, tables


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_title_history(*rows: tuple) -> list[dict]:
    """Build title history rows from (consultant_id, title_level, start_date) tuples.

    Each tuple may also include event_type, salary and end_date, in that order.
    """
    columns = "consultant_id title_level start_date event_type salary end_date".split()
    return [dict(zip(columns, row)) for row in rows]


def lines(*rows: tuple) -> list[dict]:
    return make_rows("consultant_id deliverable_id work_date hours_worked", *rows)


def make_assignments(*rows: tuple) -> list[dict]:
    return make_rows("project_id consultant_id start_date end_date", *rows)


def run_job(
    spark: SparkSession, job: Callable, where: str = "true", **source: list
) -> list[tuple]:
    """Run a job and return its filtered, sorted rows, with dates as strings and decimals as floats.

    Omitted primary keys default to the input row's 1-based position.
    """
    source_with_ids = {
        table_name: [
            {primary_key(table_name): row_id} | row
            for row_id, row in enumerate(rows, start=1)
        ]
        for table_name, rows in source.items()
    }
    result_df = job(spark, tables(spark, **source_with_ids)).filter(where)
    return [tuple(map(_normalize_value, row)) for row in collect_sorted(result_df)]


def _normalize_value(value):
    if isinstance(value, date):
        return str(value)
    return round(float(value), 6) if isinstance(value, Decimal | float) else value
