"""Simulate indirect costs, which are not attributable to any project."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    date_sub,
    expr,
    posexplode,
    row_number,
    sin,
    when,
)

from hourbook.functions.columns import at_least, map_lookup, all_not_null
from hourbook.functions.draws import Draws
from hourbook.functions.exact import to_money
from hourbook.operators.series import apply_carryover
from hourbook.plans.projects.portfolio import get_planned_months
from hourbook.policy import SEED
from hourbook.sources.files import write_csv
from hourbook.sources.firm import Firm, Source


@dataclass(frozen=True)
class CostModel:
    """Monthly cost means and standard deviations, with per-unit and time-based adjustments."""

    labor: tuple[float, float] = (125_000, 5_000)
    other: tuple[float, float] = (30_000, 3_000)
    unit_factors: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.7, 3: 1.2, 4: 0.8}
    )
    inflation: float = 0.005
    drift: float = 0.0005
    seasonality: float = 0.05
    carried_share: float = 0.5
    opening_factor: float = 2.0
    opening_lead_days: int = 30
    outlier_chance: float = 0.01
    outlier_factors: tuple[float, float] = (1.1, 1.3)


def indirect_cost_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    seed: int = SEED,
    model: CostModel | None = None,
) -> DataFrame:
    """Simulate each unit's monthly indirect labor and other costs, starting from its opening date.

    The ``expected`` columns include inflation, seasonality and carryover from the previous month.
    The cost columns add inflation drift, noise and rare outliers. The report is written as CSV
    to ``indirect_costs``, overwriting any existing report.
    """
    firm = Firm(spark, source, output)
    model = model or CostModel()
    draws = Draws(seed, "unit_code", "month_start")
    base_costs = {}
    for cost_type, (mean, stddev) in {
        "labor": model.labor,
        "other": model.other,
    }.items():
        base_costs[f"expected_{cost_type}"] = _base_monthly_cost(model, mean, 0.0, 0.0)
        base_costs[f"drawn_{cost_type}"] = _base_monthly_cost(
            model, mean, col("drift"), draws.normal(cost_type, stddev)
        )
    is_outlier = draws.chance("outlier", model.outlier_chance)
    outlier_factor = when(
        is_outlier, draws.uniform("surge", *model.outlier_factors)
    ).otherwise(1.0)
    unit_months = _build_unit_months(firm.read("project"), model, seed).withColumns(
        base_costs
    )
    report = (
        apply_carryover(
            unit_months,
            list(base_costs),
            model.carried_share,
            "unit_code",
            "month_start",
        )
        .select(
            "unit_code",
            "month_start",
            date_format("month_start", "MMM-yy").alias("month_label"),
            "expected_labor",
            "expected_other",
            to_money(col("drawn_labor") * outlier_factor).alias("labor_cost"),
            to_money(col("drawn_other") * outlier_factor).alias("other_cost"),
        )
        .withColumn("total_cost", to_money(col("labor_cost") + col("other_cost")))
    )
    return write_csv(report, firm.path("indirect_costs"))


def _build_unit_months(projects: DataFrame, model: CostModel, seed: int) -> DataFrame:
    """Return one row per unit and month since ``opening``, with firm-wide inflation ``drift``."""
    drift_step = Draws(seed, "month_start").uniform("drift", -model.drift, model.drift)
    return (
        projects.filter(all_not_null("unit_code", "planned_start_date"))
        .groupBy("unit_code")
        .agg(
            date_sub(F.min("planned_start_date"), model.opening_lead_days).alias(
                "opening"
            )
        )
        .withColumn("months", get_planned_months(projects).scalar())
        .select(
            "unit_code",
            "opening",
            posexplode("months").alias("month_no", "month_start"),
        )
        .withColumn("drift", F.sum(drift_step).over(_cumulative_unit_window()))
        .filter("last_day(month_start) >= opening")
    )


def _base_monthly_cost(
    model: CostModel, mean: float, drift: Column | float, noise: Column | float
) -> Column:
    """Compute the monthly cost before carryover.

    A unit's first month is either scaled by ``opening_factor`` or initialized with the carryover
    from an average month.
    """
    baseline = (
        map_lookup("unit_code", model.unit_factors, 1.0)
        * mean
        * (1 + model.inflation + drift)
    )
    seasonal_factor = 1 + model.seasonality * sin(math.pi * col("month_no") / 12)
    cost = at_least(baseline + noise) * seasonal_factor
    is_opening_month = expr("month_no = 0 or last_day(month_start) = opening")
    return (
        when(is_opening_month, cost * model.opening_factor)
        .when(
            row_number().over(_cumulative_unit_window()) == 1,
            cost + model.carried_share * mean,
        )
        .otherwise(cost)
    )


def _cumulative_unit_window() -> WindowSpec:
    return Window.partitionBy("unit_code").orderBy("month_start")
