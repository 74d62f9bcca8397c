"""Expense ledger posting, aggregation, validation and export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    equal_null,
    explode,
    expr,
    greatest,
    isnull,
    last_day,
    lead,
    least,
    length,
    lit,
    row_number,
    to_json,
    when,
    zeroifnull,
)

from hourbook.functions.columns import first_matching_rule, all_not_null
from hourbook.functions.dates import trunc_to_month, month_sequence, year_month
from hourbook.functions.exact import MONEY_TYPE, to_money
from hourbook.operators.checks import require_same_rows
from hourbook.operators.joins import join_lookup
from hourbook.operators.ordered import with_new_ids
from hourbook.operators.series import apply_carryover, z_score
from hourbook.policy import AS_OF, IN_PROGRESS, NOT_STARTED
from hourbook.sources.files import write_csv
from hourbook.sources.firm import Firm, Source
from hourbook.sources.planning_documents import (
    parse_documents,
    extract_planned_expenses,
)
from hourbook.sources.storage import materialize


def expense_posting(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    catch_up: bool = True,
) -> DataFrame:
    """Idempotently post the planned expenses that are due for active projects.

    An entry is already posted if the ledger has a row with the same project, deliverable, date and
    amount. Without ``catch_up``, only entries dated exactly ``as_of`` are due. The new rows are
    appended to the working copy of ``project_expense`` and returned. Invalid entries are written to
    ``invalid_expense_entries``, and projects with no entries to ``projects_without_expense_plan``.
    """
    firm = Firm(spark, source, output)
    documents = (
        firm.read("project")
        .filter(col("project_status").isin(NOT_STARTED, IN_PROGRESS))
        .join(firm.read("project_document"), "project_id", "left")
    )
    validation_error = first_matching_rule(
        {
            "no_readable_document": col("parse_status") != "ok",
            "no_planned_expenses": isnull("entry_no"),
            "bad_amount": isnull("amount"),
            "bad_deliverable": isnull("deliverable_id"),
            "bad_date": isnull("expense_date"),
        }
    )
    entries = materialize(
        extract_planned_expenses(parse_documents(documents), MONEY_TYPE)
        .withColumn("problem", validation_error)
        .withColumn("entry", when(all_not_null("problem"), to_json("entry")))
    )
    projects_without_plan = entries.filter("entry_no is null").select(
        "project_id", "problem"
    )
    invalid_entries = entries.filter(all_not_null("entry_no", "problem")).select(
        "project_id", "entry_no", "entry", "problem"
    )
    firm.write("projects_without_expense_plan", projects_without_plan)
    firm.write("invalid_expense_entries", invalid_entries)

    ledger = firm.working_copy("project_expense")
    dedup_keys = ["project_id", "deliverable_id", "expense_date", "amount"]
    is_due = col("expense_date") <= as_of if catch_up else col("expense_date") == as_of
    new_entries = materialize(
        entries.filter(all_not_null(*dedup_keys) & is_due)
        .join(ledger.read().select(*dedup_keys).distinct(), dedup_keys, "left_anti")
        .select(
            "project_id",
            "entry_no",
            "deliverable_id",
            "expense_date",
            last_day("expense_date").alias("posting_date"),
            "amount",
            "description",
            "category",
            "is_billable",
        )
    )
    ledger.append(
        with_new_ids(
            new_entries, "expense_id", ledger.read(), ["project_id", "entry_no"]
        )
    )
    return new_entries


def expense_ledger_summary(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Sum the posted expenses per project and category, split into billable and non-billable."""
    category = when(col("category") != "", col("category")).otherwise("Uncategorized")
    # After aggregation, each window partition has one row per category regardless of expense count.
    project_window = Window.partitionBy("project_id")
    return (
        Firm(spark, source)
        .read("project_expense")
        .filter(all_not_null("project_id", "amount") & (col("expense_date") <= as_of))
        .groupBy("project_id", category.alias("category"))
        .agg(
            count("*").alias("line_count"),
            to_money(F.sum("amount")).alias("total_amount"),
            to_money(expr("sum(if(is_billable, amount, null))")).alias(
                "billable_amount"
            ),
        )
        .withColumns(
            {
                "non_billable_amount": to_money(expr("total_amount - billable_amount")),
                "project_total": to_money(F.sum("total_amount").over(project_window)),
                "project_billable": to_money(
                    F.sum("billable_amount").over(project_window)
                ),
            }
        )
    )


def expense_window_check(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Find expenses dated outside the overlap of their deliverable and project date ranges."""
    firm = Firm(spark, source)
    deliverables = firm.read("deliverable").selectExpr(
        "deliverable_id",
        "project_id as owner_id",
        "planned_start_date as deliverable_from",
        "coalesce(submission_date, due_date) as deliverable_to",
    )
    projects = firm.read("project").selectExpr(
        "project_id",
        "planned_start_date as project_from",
        "coalesce(actual_end_date, planned_end_date) as project_to",
    )
    expenses = firm.read("project_expense").filter(all_not_null("expense_date"))
    finding = first_matching_rule(
        {
            "wrong_project": ~equal_null("owner_id", "project_id"),
            "empty_period": expr("allowed_from >= allowed_to"),
            "too_early": expr("expense_date < allowed_from"),
            "too_late": expr("expense_date > allowed_to"),
        }
    ).alias("finding")
    return (
        join_lookup(
            join_lookup(expenses, deliverables, "deliverable_id"),
            projects,
            "project_id",
        )
        .withColumn("allowed_from", greatest("deliverable_from", "project_from"))
        .withColumn("allowed_to", least("deliverable_to", "project_to", lit(as_of)))
        .select("expense_id", "expense_date", "allowed_from", "allowed_to", finding)
        .filter(all_not_null("finding"))
    )


def expense_trend_outliers(
    spark: SparkSession,
    source: Source,
    carried_share: float = 0.5,
    z_limit: float = 2.0,
) -> DataFrame:
    """Compute monthly spend per unit and flag months whose absolute z-score exceeds ``z_limit``.

    ``carried_amount`` is the month's spend plus ``carried_share`` of the previous ``carried_amount``.
    The first month is initialized to the steady-state value for its level of spend.
    """
    firm = Firm(spark, source)
    project_spend = (
        firm.read("project_expense")
        .filter(all_not_null("amount", "expense_date"))
        .groupBy("project_id", trunc_to_month("expense_date").alias("month"))
        .agg(F.sum("amount").alias("amount"))
    )
    unit_window = Window.partitionBy("unit_code")
    gap_fill_end = date_sub(lead("month").over(unit_window.orderBy("month")), 1)
    unit_months = (
        join_lookup(
            project_spend,
            firm.read("project").filter(all_not_null("unit_code")),
            "project_id",
        )
        .groupBy("unit_code", "month")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("until", coalesce(gap_fill_end, "month"))
        .withColumn("month_start", explode(month_sequence("month", "until")))
        .withColumn(
            "month_amount", to_money(expr("if(month_start = month, amount, null)"))
        )
    )
    cumulative_window = unit_window.orderBy("month_start")
    warmup_factor = when(
        row_number().over(cumulative_window) == 1, 1 / (1 - carried_share)
    ).otherwise(1.0)
    carryover_input = unit_months.withColumn(
        "carried_amount", warmup_factor * col("month_amount")
    )
    return (
        apply_carryover(
            carryover_input,
            ["carried_amount"],
            carried_share,
            "unit_code",
            "month_start",
        ).select(
            "unit_code",
            "month_start",
            "month_amount",
            to_money(F.sum("month_amount").over(cumulative_window)).alias(
                "running_amount"
            ),
            "carried_amount",
            z_score(col("month_amount"), unit_window).alias("z_score"),
        )
        # Round so that floating-point error does not flag a z-score exactly at the threshold.
        .withColumn(
            "is_outlier", expr(f"coalesce(round(abs(z_score), 12) > {z_limit}, false)")
        )
    )


def expense_csv_round_trip(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the ledger to ``expense_export`` as CSV partitioned by month, and verify the export.

    Fails unless the rows read back match the ledger exactly. Returns monthly control totals.
    """
    firm = Firm(spark, source, output)
    ledger = firm.read("project_expense").withColumn(
        "year_month", year_month("expense_date", "undated")
    )
    exported = write_csv(ledger, firm.path("expense_export"), "year_month")
    require_same_rows(ledger, exported, "The exported files differ from the ledger.")
    return exported.groupBy("year_month").agg(
        count("*").alias("row_count"),
        to_money(F.sum("amount")).alias("total_amount"),
        count_if("is_billable").alias("billable_rows"),
        count_if(isnull("description")).alias("null_descriptions"),
        count_if(col("description") == "").alias("empty_descriptions"),
        zeroifnull(F.sum(length("description"))).alias("description_length"),
    )
