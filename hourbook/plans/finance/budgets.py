"""Expense planning: category budgets and their instalments."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_add,
    expr,
    least,
    lit,
    posexplode,
    transform,
)

from hourbook import policy
from hourbook.functions.columns import clamp, explode_records, literal, all_not_null
from hourbook.functions.draws import Draws
from hourbook.functions.exact import divide_half_up, to_money
from hourbook.operators.allocation import split_into_instalments
from hourbook.operators.joins import join_lookup
from hourbook.plans.projects.planning import planned_days
from hourbook.policy import SEED
from hourbook.sources.firm import Firm, Source

INSTALMENT_FRACTIONS = (Decimal("0.5"), Decimal("0.4"), Decimal("0.3"), Decimal("0.1"))

# Each category budget is split into 1-5 entries; all but the last take 10-50% of the remainder.
_MAX_ENTRIES = 5
_ENTRY_FRACTION_RANGE = (0.1, 0.5)


def expense_budget(spark: SparkSession, source: Source) -> DataFrame:
    """Compute expense budgets per deliverable and category, and compare them with actual spend."""
    firm = Firm(spark, source)
    join_keys = ["deliverable_id", "category"]
    actual_spend = (
        firm.read("project_expense")
        .groupBy(*join_keys)
        .agg(F.sum("amount").alias("spent"))
    )
    return (
        compute_category_budgets(
            firm.read("deliverable"), _with_base_amount(firm.read("project"))
        )
        .join(actual_spend, join_keys, "left")
        .select(*join_keys, "is_billable", "budget", to_money("spent").alias("spent"))
        .withColumn("over_budget", col("spent") > col("budget"))
    )


def expense_plan(spark: SparkSession, source: Source, seed: int = SEED) -> DataFrame:
    """Split each category budget into dated entries that sum exactly to the budget.

    The result forecasts project cash requirements. Projects with neither a price nor an estimated
    budget, or with invalid planned dates, are excluded.
    """
    firm = Firm(spark, source)
    projects = _with_base_amount(
        firm.read("project").filter("planned_end_date >= planned_start_date")
    )
    return plan_entries(
        compute_category_budgets(firm.read("deliverable"), projects), seed
    )


def expense_instalments(
    spark: SparkSession,
    source: Source,
    fractions: Sequence[Decimal] = INSTALMENT_FRACTIONS,
) -> DataFrame:
    """Split each expense by ``fractions`` of its remaining balance, plus a final instalment."""
    expenses = Firm(spark, source).read("project_expense").filter("amount > 0")
    return _split_into_instalments(expenses, "amount", lit(list(fractions))).select(
        "expense_id", "entry_no", "instalment", "remaining_after"
    )


def compute_category_budgets(deliverables: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute the ``budget`` per deliverable and category from each project's ``base`` amount."""
    weighted_deliverables = deliverables.filter("planned_hours > 0").select(
        "deliverable_id",
        "project_id",
        "deliverable_name",
        col("planned_hours").alias("weight"),
    )
    total_weights = weighted_deliverables.groupBy("project_id").agg(
        F.sum("weight").alias("total_weight")
    )
    categories = explode_records(
        policy.EXPENSE_CATEGORIES,
        "category string, percent int, is_billable boolean, lowest int, highest int",
    )
    prorated_amount = divide_half_up(
        expr("base * weight * percent"), expr("total_weight * 100")
    )
    return (
        join_lookup(
            weighted_deliverables,
            projects.join(total_weights, "project_id"),
            "project_id",
        )
        .select("*", categories)
        .withColumn("budget", to_money(clamp(prorated_amount, "lowest", "highest")))
    )


def plan_entries(budgets: DataFrame, seed: int) -> DataFrame:
    """Split ``compute_category_budgets`` rows into entries within the project's planned dates."""
    draws = Draws(seed, "deliverable_id", "category")
    num_splits = draws.integer("splits", 0, _MAX_ENTRIES - 1)
    fractions = transform(
        F.slice(literal(range(_MAX_ENTRIES)), 1, num_splits),
        lambda index: draws.at(index)
        .uniform("fraction", *_ENTRY_FRACTION_RANGE)
        .cast("decimal(5,4)"),
    )
    entry_date = date_add(
        "planned_start_date", draws.at("entry_no").integer("day", 0, planned_days())
    )
    return _split_into_instalments(budgets, "budget", fractions).select(
        "project_id",
        "deliverable_id",
        "category",
        "entry_no",
        least(entry_date, "actual_end_date").alias("expense_date"),
        col("instalment").alias("amount"),
        concat_ws(" expense for ", "category", "deliverable_name").alias("description"),
        "is_billable",
    )


def _with_base_amount(projects: DataFrame) -> DataFrame:
    base_amount = coalesce("price", "estimated_budget")
    return projects.withColumn("base", base_amount).filter(all_not_null("base"))


def _split_into_instalments(
    df: DataFrame, amount_col: str, fractions: Column
) -> DataFrame:
    """Return one row per instalment, dropping instalments of less than a cent."""
    return (
        df.select(
            "*",
            posexplode(split_into_instalments(amount_col, fractions)).alias(
                "at", "entry"
            ),
        )
        .selectExpr(*df.columns, "at + 1 as entry_no", "entry.*")
        .filter("instalment > 0")
    )
