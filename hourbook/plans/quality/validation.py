"""Row-level validation that accepts valid rows and quarantines the rest with a reject reason."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from hourbook.functions.columns import any_null, first_matching_rule, all_not_null
from hourbook.functions.dates import is_weekday
from hourbook.operators.checks import IntegrityError
from hourbook.operators.joins import join_lookup
from hourbook.policy import AS_OF
from hourbook.sources.firm import Firm, Source
from hourbook.sources.storage import materialize
from hourbook.sources.tables import write_split

# Deduplication key: timesheet lines that match on these columns are duplicates.
LINE_CONTENT_COLUMNS = ["consultant_id", "deliverable_id", "work_date", "hours_worked"]

_REFERENCE_KEYS = ["consultant_id", "deliverable_id"]

# Precision and length limits of the strict project schema.
_STRICT_DECIMAL_TYPE = "decimal(10,2)"
_STRICT_LENGTHS = {"project_name": 255, "project_type": 100, "project_status": 100}


def timesheet_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Reject incomplete or duplicate timesheet lines and those with bad references, hours or dates.

    A single pass writes the ``table=accepted`` and ``table=quarantine`` partitions of
    ``validated_timesheet``. Raises ``IntegrityError`` if their row counts do not reconcile with
    the input. Returns the rejected lines.
    """
    firm = Firm(spark, source, output)
    timesheet = firm.read("timesheet")
    duplicates = (
        timesheet.groupBy(*LINE_CONTENT_COLUMNS)
        .agg(F.min("timesheet_id").alias("original_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    fallback_reason = first_matching_rule(
        {
            "bad_hours": expr("hours_worked <= 0 or hours_worked > 24"),
            "weekend": ~is_weekday("work_date"),
            "duplicate": expr("timesheet_id > original_id"),
        }
    )
    validated = (
        join_lookup(
            validate_lines(firm, timesheet), duplicates, LINE_CONTENT_COLUMNS, "left"
        )
        .withColumn("reject_reason", coalesce("reject_reason", fallback_reason))
        .selectExpr(
            *timesheet.columns,
            "reject_reason",
            "if(reject_reason = 'duplicate', original_id, null) as duplicate_of",
            "if(reject_reason is null, 'accepted', 'quarantine') as `table`",
        )
    )
    written = write_split(validated, firm.path("validated_timesheet.parquet"), "table")
    if written.count() != timesheet.count():
        raise IntegrityError(
            "Accepted and rejected lines do not add up to the timesheet."
        )
    return written.filter("`table` = 'quarantine'").select(
        "timesheet_id", "reject_reason", "duplicate_of"
    )


def project_conform(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Conform projects to the strict schema, applying defaults and rejecting invalid rows.

    Oversized values are never truncated. Accepted rows are written to ``strict_project``; rejected
    rows are written unchanged, with their reason, to ``rejected_project``. Returns the validation
    result for every project.
    """
    firm = Firm(spark, source, output)
    projects = firm.read("project")
    defaults = {
        "project_status": lit("Active"),
        "created_at": lit(as_of).cast("timestamp_ntz"),
    }
    decimal_casts = {
        name: col(name).try_cast(_STRICT_DECIMAL_TYPE)
        for name in ("price", "planned_hours")
    }
    length_checks = (
        f"length({name}) > {limit}" for name, limit in _STRICT_LENGTHS.items()
    )
    overflow_checks = [
        all_not_null(name) & isnull(cast_value)
        for name, cast_value in decimal_casts.items()
    ]
    reason = first_matching_rule(
        {
            "missing_client": isnull("client_id"),
            "missing_name": isnull("project_name"),
            "missing_type": isnull("project_type"),
            "text_too_long": expr(" or ".join(length_checks)),
            "number_too_large": greatest(*overflow_checks),
        }
    )
    validated = projects.withColumn("reject_reason", reason)
    conformed = validated.withColumns(
        {
            "defaults_applied": sum(isnull(name).cast("int") for name in defaults),
            **{name: coalesce(name, default) for name, default in defaults.items()},
            **decimal_casts,
        }
    ).withColumnRenamed("planned_hours", "plan_hours")
    audit_columns = ["defaults_applied", "reject_reason"]
    firm.write(
        "strict_project", conformed.filter("reject_reason is null").drop(*audit_columns)
    )
    firm.write("rejected_project", validated.filter(all_not_null("reject_reason")))
    return conformed.select(
        "project_id",
        "project_status",
        "created_at",
        "price",
        "plan_hours",
        *audit_columns,
    )


def validate_lines(firm: Firm, lines: DataFrame) -> DataFrame:
    """Add a ``reject_reason`` to lines with a missing value or unknown consultant or deliverable.

    Only distinct (consultant, deliverable) pairs are looked up. The lines are then joined once to
    the few invalid pairs, which avoids shuffling them for each of the large parent tables.
    """
    return with_reject_reasons(lines, materialize(find_invalid_references(firm, lines)))


def find_invalid_references(firm: Firm, lines: DataFrame) -> DataFrame:
    """Return the (consultant, deliverable) pairs with an unknown ID and their ``reject_reason``."""
    pairs = (
        lines.filter(all_not_null(*_REFERENCE_KEYS)).select(*_REFERENCE_KEYS).distinct()
    )
    rules = {}
    for table, key in zip(["consultant", "deliverable"], _REFERENCE_KEYS):
        pairs = join_lookup(
            pairs, firm.read(table).selectExpr(key, f"true as {table}"), key, "left"
        )
        rules[f"unknown_{table}"] = isnull(table)
    validated = pairs.select(
        *_REFERENCE_KEYS, first_matching_rule(rules).alias("reject_reason")
    )
    return validated.filter(all_not_null("reject_reason"))


def with_reject_reasons(lines: DataFrame, invalid_refs: DataFrame) -> DataFrame:
    """Add a ``reject_reason`` for missing values or pairs from ``find_invalid_references``."""
    reason = when(any_null(LINE_CONTENT_COLUMNS), "missing_value").otherwise(
        col("reject_reason")
    )
    return join_lookup(lines, invalid_refs, _REFERENCE_KEYS, "left").withColumn(
        "reject_reason", reason
    )
