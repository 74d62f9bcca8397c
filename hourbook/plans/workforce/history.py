"""Title history queries: latest records, point-in-time lookups, spells and overlap detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    equal_null,
    expr,
    isnull,
    lag,
    least,
    max_by,
    min_by,
    struct,
    when,
)

from hourbook.functions.columns import all_not_null
from hourbook.operators.intervals import filter_valid_intervals
from hourbook.operators.joins import join_lookup
from hourbook.operators.ordered import id_block, with_prefix_max
from hourbook.operators.temporal import latest_per_key
from hourbook.plans.workforce.staff import (
    is_exit,
    filter_started_by,
    build_title_timeline,
    with_title_as_of,
)
from hourbook.policy import AS_OF
from hourbook.sources.firm import Firm, Source


def latest_title_rows(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return each consultant's latest history rows, including ties.

    Duplicates and corrections share a start date. ``is_chosen`` flags the row with the highest
    ID, which is the one all other jobs use.
    """
    history = filter_started_by(Firm(spark, source).read("title_history"), as_of)
    start_dates = history.groupBy("consultant_id", "start_date").agg(
        count("*").alias("tie_count"), F.max("history_id").alias("chosen_id")
    )
    latest_start_dates = latest_per_key(start_dates, ["consultant_id"], ["start_date"])
    return join_lookup(
        history, latest_start_dates, ["consultant_id", "start_date"]
    ).selectExpr(
        "history_id",
        "consultant_id",
        "start_date",
        "title_level",
        "event_type",
        "salary",
        "tie_count",
        "history_id = chosen_id as is_chosen",
    )


def title_at_work_date(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the consultant's title and salary as of each timesheet row's work date.

    ``in_force`` is false if the matching history row had already ended or no row matches.
    """
    firm = Firm(spark, source)
    title_columns = ["history_id", "title_level", "salary"]
    timesheets = with_title_as_of(
        firm.read("timesheet"),
        firm.read("title_history"),
        "work_date",
        *title_columns,
        "end_date",
    )
    return timesheets.selectExpr(
        "timesheet_id",
        *title_columns,
        "history_id is not null and (end_date is null or end_date >= work_date) as in_force",
    )


def title_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse each consultant's consecutive rows with the same title into contiguous spells.

    Stored end dates are unreliable, so a spell lasts until the next title starts. The last spell
    stays open unless it ends in an exit.
    """
    history = (
        Firm(spark, source).read("title_history").filter(all_not_null("title_level"))
    )
    window = Window.partitionBy("consultant_id").orderBy("start_date")
    is_final_exit = isnull("superseded_on") & is_exit()
    effective_end = when(is_final_exit, coalesce("end_date", "start_date")).otherwise(
        date_sub("superseded_on", 1)
    )
    return (
        build_title_timeline(history)
        .withColumn(
            "is_change", ~equal_null("title_level", lag("title_level").over(window))
        )
        .withColumn("spell_no", count_if("is_change").over(window).cast("int"))
        .groupBy("consultant_id", "spell_no", "title_level")
        .agg(
            F.min("start_date").alias("valid_from"),
            max_by(effective_end, "start_date").alias("valid_to"),
            F.max(when(is_final_exit, col("event_type"))).alias("exit_type"),
            min_by("salary", "start_date").alias("first_salary"),
            max_by("salary", "start_date").alias("last_salary"),
            count("*").alias("row_count"),
        )
    )


def history_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows that overlap an earlier row for the same consultant and would be paid twice.

    Each row is compared only with the earlier row that ends last, avoiding an all-pairs comparison.
    """
    history = filter_valid_intervals(Firm(spark, source).read("title_history")).filter(
        all_not_null("consultant_id")
    )
    # The max of this key is the row that ends last. Ties go to the earliest start, then lowest ID.
    end_sort_key = expr(
        "struct(end_date is null as is_open, end_date,"
        " -unix_date(start_date) as earliness, ~history_id as inverted_id)"
    )
    with_earlier_row = with_prefix_max(
        history,
        "earlier",
        end_sort_key,
        order=["start_date", "history_id"],
        by=["consultant_id"],
        block=struct("start_date", id_block("history_id").alias("ids")),
    )
    return with_earlier_row.filter(
        "earlier.is_open or start_date <= earlier.end_date"
    ).select(
        "history_id",
        "consultant_id",
        bitwise_not("earlier.inverted_id").alias("earlier_history_id"),
        col("start_date").alias("overlap_start"),
        least("end_date", "earlier.end_date").alias("overlap_end"),
        is_exit().alias("is_exit"),
    )
