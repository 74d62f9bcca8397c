"""Prepare consultant records for the staff directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from hourbook.functions.columns import holds
from hourbook.functions.text import is_plain_latin, build_email_address, strip_accents
from hourbook.operators.joins import with_group_totals
from hourbook.plans.workforce.staff import has_known_unit, unit_or_default
from hourbook.sources.firm import Firm, Source
from hourbook.sources.storage import materialize


def consultant_onboarding(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    mail_domain: str = "firm.example",
) -> DataFrame:
    """Normalize names, derive work email addresses and default unknown units to the home unit.

    An ``email_count`` above 1 indicates a duplicate address. Writes ``prepared_consultant`` and
    ``unit_report``, which gives the headcount per unit and raw unit code to expose unmatched codes.
    """
    firm = Firm(spark, source, output)
    consultants = firm.read("consultant")
    unit_repaired = (~holds(has_known_unit())).alias("unit_repaired")
    first_is_latin, last_is_latin = map(
        is_plain_latin, ["first_name_plain", "last_name_plain"]
    )
    email = build_email_address(
        when(first_is_latin, col("first_name")).otherwise(col("first_name_plain")),
        when(last_is_latin, col("last_name")).otherwise(col("last_name_plain")),
        "consultant_id",
        mail_domain,
    )
    normalized_names = {
        f"{name}_plain": strip_accents(name) for name in ("first_name", "last_name")
    }
    # Materialize so the Python UDF runs only once, even though the rows are read twice.
    with_emails = materialize(
        consultants.withColumns(normalized_names).select(
            "consultant_id",
            *normalized_names,
            (first_is_latin & last_is_latin).alias("is_latin"),
            email.alias("email"),
            "unit_code",
        )
    )
    prepared = with_group_totals(with_emails, ["email"], email_count=count("*")).select(
        *with_emails.drop("unit_code").columns,
        "email_count",
        unit_or_default(),
        unit_repaired,
    )
    grouped_by_unit = consultants.groupBy(
        unit_or_default(), col("unit_code").alias("stored_unit_code"), unit_repaired
    )
    firm.write("unit_report", grouped_by_unit.agg(count("*").alias("headcount")))
    return firm.write("prepared_consultant", prepared)
