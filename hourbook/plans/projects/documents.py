"""Parsing, generation and drift detection for project planning documents."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_arrays,
    map_keys,
    sort_array,
    struct,
    transform,
    transform_values,
)

from hourbook.functions.columns import all_not_null
from hourbook.functions.exact import HOURS_TYPE, MONEY_TYPE, to_money
from hourbook.functions.nested import (
    format_dates_as_strings,
    json_integer,
    json_number,
    json_text,
)
from hourbook.operators.joins import join_lookup, union_by_name
from hourbook.plans.staffing.workload import get_members_as_of
from hourbook.policy import AS_OF
from hourbook.sources.files import write_json
from hourbook.sources.firm import Firm, Source
from hourbook.sources.planning_documents import parse_documents
from hourbook.sources.storage import materialize


def project_document_parse(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Summarize each planning document in typed columns.

    A field with the wrong type only affects the columns derived from it. Documents that are not a
    single JSON object are written unchanged to ``invalid_documents``.
    """
    firm = Firm(spark, source, output)
    expense_total = aggregate(
        "predefined_expenses",
        to_money(lit(0)),
        lambda acc, expense: (
            acc + to_money(json_number(expense["Amount"], MONEY_TYPE))
        ).try_cast(MONEY_TYPE),
    )
    parsed_df = materialize(
        parse_documents(firm.read("project_document")).select(
            "project_id",
            "parse_status",
            array_size("team").alias("team_size"),
            array_size(map_keys("deliverables")).alias("deliverable_count"),
            json_number("target_hours", "double").alias("target_hours"),
            json_integer("target_team_size", "int").alias("target_team_size"),
            array_size("predefined_expenses").alias("expense_count"),
            expense_total.alias("expense_amount"),
            expr("if(parse_status = 'invalid', custom_data, null) as custom_data"),
        )
    )
    invalid_df = parsed_df.filter(all_not_null("custom_data")).select(
        "project_id", "custom_data"
    )
    firm.write("invalid_documents", invalid_df)
    return parsed_df.drop("custom_data")


def project_document_build(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Build one nested document per project with its current team, deliverables and expense totals.

    Overwrites ``project_documents``, serializing deliverables as an object keyed by ID.
    Assignments and expenses are pre-aggregated before ``collect_list``, so no group is larger
    than its output document.
    """
    firm = Firm(spark, source, output)
    expense_totals = (
        firm.read("project_expense")
        .filter(all_not_null("category"))
        .groupBy("project_id", "category")
        .agg(
            to_money(F.sum("amount")).alias("amount"),
            F.max("expense_date").alias("last_date"),
        )
    )
    array_fields = {
        "team": (
            get_members_as_of(firm.read("project_team"), as_of),
            col("consultant_id"),
        ),
        "deliverables": (
            firm.read("deliverable"),
            expr("struct(deliverable_id, planned_hours as target_hours, due_date)"),
        ),
        "expenses": (expense_totals, struct("category", "amount", "last_date")),
    }
    documents = firm.read("project").select("project_id")
    for name, (df, element) in array_fields.items():
        grouped = df.filter(all_not_null("project_id")).groupBy("project_id")
        project_arrays = grouped.agg(sort_array(collect_list(element)).alias(name))
        documents = documents.join(project_arrays, "project_id", "left")
    documents = materialize(
        format_dates_as_strings(
            documents.withColumns(
                {name: coalesce(name, array()) for name in array_fields}
            )
        )
    )
    deliverables_by_id = map_from_arrays(
        "deliverables.deliverable_id",
        transform("deliverables", lambda item: item.dropFields("deliverable_id")),
    )
    write_json(
        documents.withColumn("deliverables", deliverables_by_id),
        firm.path("project_documents"),
    )
    return documents


def project_document_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return mismatches between parseable planning documents and the team and deliverable tables."""
    firm = Firm(spark, source)

    def extract_target_hours(_: Column, entry: Column) -> Column:
        return json_number(entry["target_hours"], HOURS_TYPE)

    documents = materialize(
        parse_documents(firm.read("project_document"))
        .filter("parse_status = 'ok'")
        .select(
            "project_id",
            transform("team", json_text).alias("team"),
            transform_values("deliverables", extract_target_hours).alias(
                "deliverables"
            ),
        )
    )
    member_kind = "'member' as kind"
    deliverable_kind = "'deliverable' as kind"
    document_dfs = [
        documents.selectExpr("project_id", member_kind, "explode(team) as item"),
        documents.selectExpr(
            "project_id",
            deliverable_kind,
            "explode(deliverables) as (item, document_hours)",
        ),
    ]
    table_dfs = [
        firm.read("project_team").selectExpr(
            "project_id", member_kind, "consultant_id as item"
        ),
        firm.read("deliverable").selectExpr(
            "project_id",
            deliverable_kind,
            "string(deliverable_id) as item",
            "planned_hours",
        ),
    ]
    document_items = union_by_name(document_dfs).withColumn("is_document", lit(True))
    table_items = join_lookup(
        union_by_name(table_dfs), documents.select("project_id"), "project_id"
    )
    mismatch_type = expr("""case when not in_table then kind || '_only_in_document'
                when not in_document then kind || '_only_in_table'
                when document_hours != table_hours then 'target_differs' end""")
    return (
        union_by_name(
            [document_items, table_items.withColumn("is_document", lit(False))]
        )
        .filter(all_not_null("item"))
        .groupBy("project_id", "kind", "item")
        .agg(
            expr("bool_or(is_document) as in_document"),
            expr("bool_or(not is_document) as in_table"),
            F.max("document_hours").alias("document_hours"),
            F.max("planned_hours").alias("table_hours"),
        )
        .withColumn("difference", mismatch_type)
        .filter(all_not_null("difference"))
        .selectExpr(
            "project_id",
            "difference",
            "item",
            "if(in_table, document_hours, null) as document_hours",
            "if(in_document, table_hours, null) as table_hours",
        )
    )
