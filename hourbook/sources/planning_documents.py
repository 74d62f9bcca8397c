"""Parse planning documents: one JSON string per project, often malformed or loosely typed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    format_string,
    inline_outer,
    isnull,
    json_object_keys,
    lit,
    octet_length,
    posexplode_outer,
    raise_error,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from hourbook import policy
from hourbook.functions.dates import parse_iso_date
from hourbook.functions.nested import json_boolean, json_integer, json_number, json_text

# Leaf values are variants so that a type mismatch does not invalidate other fields or the document.
DOCUMENT_SCHEMA = """struct<
    team: array<variant>,
    deliverables: map<string, struct<target_hours: variant>>,
    target_hours: variant,
    target_team_size: variant,
    predefined_expenses: array<struct<
        DeliverableID: variant, Amount: variant, Description: variant,
        Category: variant, IsBillable: variant, Date: variant>>
>"""

# Documents below this size cannot reach the 128 MB variant size limit.
LARGE_DOCUMENT_BYTES = 16 << 20


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add ``parse_status`` (ok, invalid or missing) and the fields of ``DOCUMENT_SCHEMA``.

    Spark's JSON readers ignore trailing content after the first value. To detect it, the text is
    wrapped in an array with its own hash appended as a sentinel: the hash is the second element
    only if the text is exactly one value. Valid JSON that is too large to parse fails the job,
    since marking it invalid would silently drop its team and expenses.
    """
    # JSON allows duplicate keys in an object; the last value is kept.
    documents.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64("custom_data")
    wrapped_json = try_parse_json(
        concat(lit("["), "custom_data", lit(","), sentinel, lit("]"))
    )
    is_large = octet_length("custom_data") > LARGE_DOCUMENT_BYTES
    is_json = json_object_keys("custom_data").isNotNull()
    error_msg = format_string(
        "The document of project %d is too large to parse.", "project_id"
    )
    wrapped_json = coalesce(
        wrapped_json, when(is_large & is_json, raise_error(error_msg))
    )
    is_object = col("custom_data").rlike(r"\A\s*\{") & (
        try_variant_get("sealed", "$[1]", "bigint") == sentinel
    )
    status = (
        when(isnull("custom_data"), "missing")
        .when(is_object, "ok")
        .otherwise("invalid")
    )
    content = when(is_object, try_variant_get("sealed", "$[0]", DOCUMENT_SCHEMA))
    # The generator blocks predicate pushdown, so each document is parsed only once.
    return (
        documents.select("*", explode_outer(array(wrapped_json)).alias("sealed"))
        .select("*", status.alias("parse_status"), inline_outer(array(content)))
        .drop("sealed")
    )


def extract_planned_members(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct (project_id, consultant_id) pairs from the documents' team lists."""
    return (
        parsed_df.select("project_id", explode("team").alias("member"))
        .select("project_id", json_text("member").alias("consultant_id"))
        .filter("consultant_id is not null")
        .distinct()
    )


def extract_planned_expenses(parsed_df: DataFrame, amount_type: str) -> DataFrame:
    """Return one row per planned expense, numbered from 1. Missing and mistyped values are null.

    A document with no expenses produces a single row with a null ``entry_no``.
    """
    entries_df = parsed_df.select(
        "*", posexplode_outer("predefined_expenses").alias("at", "entry")
    )
    return entries_df.select(
        "project_id",
        "parse_status",
        (col("at") + 1).alias("entry_no"),
        json_integer("entry.DeliverableID").alias("deliverable_id"),
        parse_iso_date(json_text("entry.Date")).alias("expense_date"),
        json_number("entry.Amount", amount_type).alias("amount"),
        json_text("entry.Description").alias("description"),
        json_text("entry.Category").alias("category"),
        json_boolean("entry.IsBillable").alias("is_billable"),
        "entry",
    )


def with_target_team_size(projects: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``target_team_size`` from each project's document, falling back to the default."""
    parsed_df = parse_documents(projects.join(documents, "project_id", "left"))
    team_size = coalesce(
        json_integer("target_team_size", "int"), lit(policy.DEFAULT_TEAM_SIZE)
    )
    return parsed_df.select(*projects.columns, team_size.alias("target_team_size"))
