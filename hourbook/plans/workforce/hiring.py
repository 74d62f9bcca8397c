"""End-to-end pipeline from hire events in the staff feed to payroll."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by

from hourbook import policy
from hourbook.functions.exact import to_money
from hourbook.operators.joins import union_by_name
from hourbook.operators.ordered import with_new_ids
from hourbook.plans.finance.payroll import compute_payments_due
from hourbook.plans.workforce.history_merge import merge_entries, load_valid_entries
from hourbook.plans.workforce.staff import filter_started_by
from hourbook.policy import AS_OF, SEED
from hourbook.sources.firm import Firm, Source
from hourbook.sources.storage import materialize


def hire_to_payroll(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    year: int = AS_OF.year + 1,
    seed: int = SEED,
) -> DataFrame:
    """Merge staff events into the title history, register new hires, and run a year's payroll.

    Updates the working copies of ``title_history`` and ``consultant``, which the payroll and
    staffing jobs read, and overwrites ``payroll_<year>``. The job is idempotent. Returns each
    consultant's pay for the year; ``is_new`` flags hires from the feed that are missing from the
    source ``consultant`` table.
    """
    firm = Firm(spark, source, output)
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    merged = _build_merged_history(firm)
    firm.working_copy("title_history").rewrite(merged)

    new_hires = (
        merged.filter((col("origin") == "event") & (col("event_type") == policy.HIRE))
        .groupBy("consultant_id")
        .agg(F.year(F.min("start_date")).alias("hire_year"))
        .join(firm.original("consultant"), "consultant_id", "left_anti")
    )
    consultant_table = firm.working_copy("consultant")
    hires_to_insert = new_hires.join(
        consultant_table.read(), "consultant_id", "left_anti"
    )
    consultant_table.append(
        hires_to_insert.withColumn("unit_code", lit(policy.HOME_UNIT))
    )

    payments = firm.write(
        f"payroll_{year}", compute_payments_due(firm, year_end, seed, year_start)
    )
    summary_inputs = [
        consultant_table.read().selectExpr(
            "consultant_id", "hire_year", "false as is_new"
        ),
        new_hires.selectExpr("consultant_id", "true as is_new"),
        filter_started_by(merged, year_end).select(
            "consultant_id", "start_date", "title_level"
        ),
        payments,
    ]
    return (
        union_by_name(summary_inputs)
        .groupBy("consultant_id")
        .agg(
            bool_or("is_new").alias("is_new"),
            F.max("hire_year").alias("hire_year"),
            max_by("title_level", "start_date").alias("title_level"),
            count("payroll_id").alias("payment_count"),
            F.min("effective_date").alias("first_payment_date"),
            to_money(F.sum("base_amount")).alias("base_pay"),
            to_money(F.sum("amount")).alias("total_pay"),
        )
        .filter("is_new is not null")
    )


def _build_merged_history(firm: Firm) -> DataFrame:
    """Merge events into the history, reusing replaced rows' IDs so reruns sample the same pay."""
    history, events = load_valid_entries(firm)
    join_keys = ["consultant_id", "start_date"]
    existing_ids = history.groupBy(*join_keys).agg(
        F.max("history_id").alias("history_id")
    )
    merged = materialize(
        merge_entries(history, events).join(existing_ids, join_keys, "left")
    )
    new_rows = merged.filter("history_id is null").drop("history_id")
    new_rows_with_ids = with_new_ids(
        new_rows, "history_id", firm.read("title_history"), join_keys[:1], join_keys[1:]
    )
    return materialize(
        union_by_name([merged.filter("history_id is not null"), new_rows_with_ids])
    )
