"""Expense audit support: audit sampling and point-in-time timesheet context."""

from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_date

from hourbook.functions.columns import all_not_null
from hourbook.functions.draws import Draws
from hourbook.functions.exact import tenths_to_hours, hours_to_tenths
from hourbook.operators.joins import build_key_prefilter
from hourbook.operators.ordered import id_block
from hourbook.operators.sampling import sample_by_weight
from hourbook.operators.temporal import as_of_scan
from hourbook.policy import SEED
from hourbook.sources.firm import Firm, Source


def expense_work_context(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deliverable's cumulative hours and latest timesheet line as of each expense's date.

    The as-of join uses the recorded date rather than the work date, so the result reflects what was
    known on the expense date. Expenses with no matching lines have no hours and no latest line.
    """
    firm = Firm(spark, source)
    expenses = firm.read("project_expense").select(
        "expense_id", "deliverable_id", "expense_date"
    )
    lines = firm.read("timesheet").filter(all_not_null("hours_worked"))
    # The as-of join only needs end-of-day values, so pre-aggregate by day before sorting.
    daily_totals = (
        build_key_prefilter(
            expenses.select("deliverable_id").distinct(), "deliverable_id"
        )(lines)
        .groupBy("deliverable_id", to_date("recorded_at").alias("recorded_on"))
        .agg(
            F.sum(hours_to_tenths("hours_worked")).alias("tenths"),
            F.max(struct("recorded_at", "timesheet_id", "consultant_id")).alias("last"),
        )
    )
    enriched_expenses = as_of_scan(
        expenses,
        daily_totals,
        ["deliverable_id"],
        "expense_date",
        ["recorded_on"],
        ["last"],
        ["tenths"],
    )
    return enriched_expenses.select(
        "expense_id",
        tenths_to_hours("tenths").alias("hours_so_far"),
        *(
            col(f"last.{name}").alias(f"last_{name}")
            for name in ("timesheet_id", "consultant_id", "recorded_at")
        ),
    )


def expense_audit_sample(
    spark: SparkSession,
    source: Source,
    sample_share: Decimal = Decimal("0.1"),
    seed: int = SEED,
) -> DataFrame:
    """Sample expenses for an audit, with probability proportional to amount.

    Uses monetary unit sampling with replacement: every cent of the positive amounts is equally
    likely. The sample size is ``sample_share`` times the number of positive expenses, rounded up.
    """
    ledger = Firm(spark, source).read("project_expense")
    population = ledger.filter("amount > 0").select("expense_id", "amount")
    population_size, total_amount = population.agg(count("*"), F.sum("amount")).first()
    draw_numbers = spark.range(1, ceil(population_size * sample_share) + 1).toDF(
        "draw_no"
    )
    cents = col("amount") * 100
    draws = Draws(seed, "draw_no")
    sampled = sample_by_weight(
        draw_numbers,
        draws,
        population,
        cents,
        order=["expense_id"],
        block=id_block("expense_id"),
    )
    population_amount = (
        lit(total_amount).cast("decimal(28,2)").alias("population_amount")
    )
    return sampled.select("draw_no", population_amount, "expense_id", "amount")
