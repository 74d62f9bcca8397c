"""Audits of key uniqueness, referential integrity and required columns across all tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from hourbook import policy
from hourbook.functions.columns import explode_literals
from hourbook.operators.checks import find_duplicate_keys, count_missing_values
from hourbook.operators.frames import create_literal_df
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.sources.firm import Firm, Source
from hourbook.sources.schemas import SCHEMAS, primary_key
from hourbook.sources.storage import materialize

NATURAL_KEYS = {
    "title_history": ["consultant_id", "start_date"],
    "payroll": ["consultant_id", "effective_date"],
    "project_team": ["project_id", "consultant_id"],
    "billing_rate": ["project_id", "title_level"],
    "timesheet": ["consultant_id", "deliverable_id", "work_date"],
}
# Each foreign key column has the same name as the parent key it references.
FOREIGN_KEYS = {
    "consultant": ["unit_code"],
    "title_history": ["consultant_id", "title_level"],
    "payroll": ["consultant_id"],
    "project": ["unit_code"],
    "project_team": ["project_id", "consultant_id"],
    "deliverable": ["project_id"],
    "billing_rate": ["project_id", "title_level"],
    "timesheet": ["consultant_id", "deliverable_id"],
    "project_expense": ["project_id", "deliverable_id"],
    "project_document": ["project_id"],
}
REQUIRED_COLUMNS = {
    "consultant": ["first_name"],
    "title_history": ["consultant_id", "title_level", "start_date"],
    "payroll": ["consultant_id"],
    "project": ["client_id", "project_name", "project_type", "project_status"],
    "deliverable": ["project_id", "deliverable_name", "due_date"],
    "billing_rate": ["project_id", "title_level", "hourly_rate"],
    "timesheet": ["consultant_id", "deliverable_id"],
    "project_expense": ["project_id", "expense_date", "amount", "description"],
}

_FOREIGN_KEY_COLUMNS = ["child_table", "child_column"]


def audit_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List the primary and natural keys that are duplicated or contain a null."""
    firm = Firm(spark, source)
    keys = {
        "primary": {table: [primary_key(table)] for table in SCHEMAS},
        "natural": NATURAL_KEYS,
    }
    return union_by_name(
        find_duplicate_keys(firm.read(table), key_columns).selectExpr(
            f"'{table}' as table_name", f"'{kind}' as key_kind", "*"
        )
        for kind, keys_by_table in keys.items()
        for table, key_columns in keys_by_table.items()
    )


def audit_required_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls and blanks in every required column. Only nulls fail the check."""
    firm = Firm(spark, source)
    return union_by_name(
        count_missing_values(firm.read(table), columns).selectExpr(
            f"'{table}' as table_name", "*", "null_rows = 0 as passed"
        )
        for table, columns in REQUIRED_COLUMNS.items()
    )


def audit_foreign_keys(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count the null and orphaned values of every foreign key.

    Orphan rows are written to ``orphan_rows``. Only distinct values are checked against the
    parent keys, and only the unmatched ones are joined back to the child rows.
    """
    firm = Firm(spark, source, output)
    foreign_keys = [
        (table, column) for table, columns in FOREIGN_KEYS.items() for column in columns
    ]
    child_tables = {table: firm.read(table) for table in FOREIGN_KEYS}
    value_counts = union_by_name(
        child_tables[table]
        .groupBy(column)
        .count()
        .selectExpr(*_labelled_value_exprs(table, column), "count")
        for table, column in foreign_keys
    )
    match_counts = materialize(
        value_counts.join(_get_parent_keys(firm), ["child_column", "value"], "left")
        .groupBy(
            *_FOREIGN_KEY_COLUMNS,
            "is_known",
            expr("if(is_known, null, value) as value"),
        )
        .agg(F.sum("count").alias("count"))
    )
    child_values = union_by_name(
        child_tables[table].selectExpr(
            *_labelled_value_exprs(table, column),
            f"string({primary_key(table)}) as row_id",
        )
        for table, column in foreign_keys
    )
    orphans = join_lookup(child_values, match_counts, [*_FOREIGN_KEY_COLUMNS, "value"])
    firm.write(
        "orphan_rows", orphans.select("child_table", "row_id", "child_column", "value")
    )

    foreign_keys_df = create_literal_df(
        spark, foreign_keys, "child_table string, child_column string"
    )
    return (
        union_by_name([foreign_keys_df, match_counts])
        .fillna({"count": 0})
        .groupBy(*_FOREIGN_KEY_COLUMNS)
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(if(is_known is null and value is null, count, 0)) as null_rows"),
            expr("sum(if(value is null, 0, count)) as orphan_rows"),
            count("value").alias("orphan_values"),
        )
    )


def _labelled_value_exprs(table: str, column: str) -> list[str]:
    label_exprs = [f"'{table}' as child_table", f"'{column}' as child_column"]
    return [*label_exprs, f"string({column}) as value"]


def _get_parent_keys(firm: Firm) -> DataFrame:
    """Return all valid foreign key values, cast to string."""
    tables = ["consultant", "project", "deliverable"]
    parents_by_key = {primary_key(table): firm.read(table) for table in tables}
    for column, codes in {
        "title_level": policy.TITLES,
        "unit_code": policy.UNITS,
    }.items():
        parents_by_key[column] = firm.spark.range(1).select(
            explode_literals(codes).alias(column)
        )
    return union_by_name(
        df.selectExpr(
            f"'{key}' as child_column", f"string({key}) as value", "true as is_known"
        )
        for key, df in parents_by_key.items()
    )
