"""Archival of finished projects and their dependent records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.types import StructType

from hourbook import policy
from hourbook.operators.checks import IntegrityError
from hourbook.operators.frames import create_literal_df
from hourbook.operators.joins import union_by_name
from hourbook.operators.membership import BROADCAST_BYTES, KeySet
from hourbook.policy import AS_OF
from hourbook.sources.firm import Firm, Source
from hourbook.sources.schemas import ALL_SCHEMAS
from hourbook.sources.tables import read_table, write_split

LIVE, ARCHIVE = "live", "archive"

# Project table rows are moved to the archive. Reference table rows are copied and also stay live.
_PROJECT_TABLES = (
    "project",
    "project_team",
    "deliverable",
    "billing_rate",
    "project_expense",
    "project_document",
    "survey_answer",
)
_REFERENCE_TABLES = ("client", "consultant", "title_history")
_TABLES = (*_PROJECT_TABLES, "timesheet", *_REFERENCE_TABLES)
_COUNTS_SCHEMA = (
    "source_table string, source_rows bigint, archived_rows bigint, live_rows bigint"
)


def project_archive(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Split the tables into live and archive tiers, archiving projects that ended by ``as_of``.

    Completed and cancelled projects are archived with their teams, deliverables, timesheets, rates,
    expenses, documents and survey answers. Rows with null or orphaned foreign keys stay live.
    Referenced clients and consultants are copied so the archive is self-contained. Each table is
    written once, under ``shelves``; ``read_tier_tables`` loads either tier as a source for any job.

    Returns source, archived and live row counts per table. Raises ``IntegrityError`` if they do
    not reconcile.
    """
    firm = Firm(spark, source, output)

    def build_key_set(df: DataFrame, key: str) -> KeySet:
        return KeySet(df, key, broadcast_bytes)

    def write_tiers(table: str, archive_keys: KeySet) -> DataFrame:
        """Write both tiers of a table and return the archived rows."""
        target_tiers = lit([ARCHIVE, LIVE] if table in _REFERENCE_TABLES else [ARCHIVE])
        tier = explode(when(col("is_wanted"), target_tiers).otherwise(lit([LIVE])))
        tiered_df = archive_keys.mark(firm.read(table), "is_wanted").withColumn(
            "shelf", tier
        )
        written_df = write_split(
            tiered_df.drop("is_wanted"), _path(firm.output, table), "shelf"
        )
        return written_df.filter(col("shelf") == ARCHIVE)

    is_closed = col("project_status").isin(policy.COMPLETED, policy.CANCELLED)
    closed_projects = firm.read("project").filter(
        is_closed & (col("actual_end_date") <= as_of)
    )
    project_keys = build_key_set(closed_projects, "project_id")
    archived_tables = {
        table: write_tiers(table, project_keys) for table in _PROJECT_TABLES
    }
    archived_timesheets = write_tiers(
        "timesheet", build_key_set(archived_tables["deliverable"], "deliverable_id")
    )
    write_tiers("client", build_key_set(archived_tables["project"], "client_id"))
    consultant_keys = build_key_set(
        union_by_name([archived_tables["project_team"], archived_timesheets]),
        "consultant_id",
    )
    write_tiers("consultant", consultant_keys)
    write_tiers("title_history", consultant_keys)
    return _audit_row_counts(firm)


def read_tier_tables(
    spark: SparkSession, output: str, tier: str
) -> dict[str, DataFrame]:
    """Read the ``"live"`` or ``"archive"`` tables written by ``project_archive`` as a job source."""
    if tier not in (LIVE, ARCHIVE):
        raise ValueError(f"There is no shelf named {tier!r}.")

    def read_tier(table: str) -> DataFrame:
        schema = StructType(list(ALL_SCHEMAS[table])).add("shelf", "string")
        return read_table(spark, _path(output, table), schema).filter(
            col("shelf") == tier
        )

    return {table: read_tier(table).drop("shelf") for table in _TABLES}


def _path(output: str, table: str) -> str:
    return f"{output}/shelves/{table}.parquet"


def _audit_row_counts(firm: Firm) -> DataFrame:
    """Reconcile source and output row counts. Counting only reads the Parquet footers."""
    tables_by_location = {"source": {table: firm.read(table) for table in _TABLES}}
    tables_by_location |= {
        tier: read_tier_tables(firm.spark, firm.output, tier)
        for tier in (ARCHIVE, LIVE)
    }
    tagged_df = union_by_name(
        df.select(lit(f"{location}.{table}").alias("name"))
        for location, tables in tables_by_location.items()
        for table, df in tables.items()
    )
    counts_by_name = dict(tagged_df.groupBy("name").count().collect())
    counts = [
        (
            table,
            *(
                counts_by_name.get(f"{location}.{table}", 0)
                for location in tables_by_location
            ),
        )
        for table in _TABLES
    ]
    for table, source_rows, archived_rows, live_rows in counts:
        if (
            live_rows + (0 if table in _REFERENCE_TABLES else archived_rows)
            != source_rows
        ):
            raise IntegrityError(
                f"The shelves of {table} do not add up to its {source_rows} rows."
            )
    return create_literal_df(firm.spark, counts, _COUNTS_SCHEMA)
