"""Business rule constants. Mappings keyed 1-6 are per title; those keyed 1-4 are per unit."""

from datetime import date
from decimal import Decimal as D
from typing import NamedTuple

# Default job parameters: as-of date, reporting period and random seed.
AS_OF = date(2024, 12, 31)
REPORTING_START = date(2023, 1, 1)
FOUNDING_YEAR = 2015
SEED = 42

# Title levels and regional business units.
TITLES = {
    1: "Junior Consultant",
    2: "Consultant",
    3: "Senior Consultant",
    4: "Lead Consultant",
    5: "Project Manager",
    6: "Vice President",
}
UNITS = {
    1: "North America",
    2: "Central and South America",
    3: "EMEA",
    4: "Asia Pacific",
}
ENTRY_TITLE = 1
MIN_LEAD_TITLE = 3
MIN_MANAGER_TITLE = 4
HOME_UNIT = 1

# Column values for event types, statuses, contract types and roles.
HIRE = "Hire"
PROMOTION = "Promotion"
CONTINUATION = "Continuation"
ATTRITION = "Attrition"
LAYOFF = "Layoff"
EVENT_TYPES = [HIRE, PROMOTION, CONTINUATION, ATTRITION, LAYOFF]
NOT_STARTED = "Not Started"
IN_PROGRESS = "In Progress"
COMPLETED = "Completed"
CANCELLED = "Cancelled"
FIXED = "Fixed"
TIME_AND_MATERIAL = "Time and Material"
PROJECT_MANAGER = "Project Manager"
TEAM_LEAD = "Team Lead"
TEAM_MEMBER = "Team Member"

# Growth: annual headcount growth rates, each unit's share of hires and clients,
# and the hire count at which each unit opens, listed in evaluation order.
GROWTH_RATES = {
    2015: D("0.2"),
    2016: D("0.3"),
    2017: D("0.2"),
    2018: D("0.1"),
    2019: D("0.1"),
    2020: D("0.05"),
    2021: D("0.04"),
    2022: D("0.02"),
    2023: D("-0.05"),
    2024: D("-0.06"),
}
PLANNED_GROWTH = D("0.25")
LATER_PROJECT_GROWTH = D("0.05")
UNIT_SHARES = {1: D("0.6"), 2: D("0.1"), 3: D("0.2"), 4: D("0.1")}
UNIT_OPENING_HIRES = {3: 400, 4: 800, 2: 200}

# Careers: title distribution, salary bands, tenure before promotion, raises, attrition and layoffs.
TITLE_SHARES = {
    1: D("0.25"),
    2: D("0.3"),
    3: D("0.25"),
    4: D("0.12"),
    5: D("0.06"),
    6: D("0.02"),
}
SALARY_BANDS = {
    1: (50_000, 60_000),
    2: (70_000, 80_000),
    3: (90_000, 120_000),
    4: (120_000, 150_000),
    5: (150_000, 200_000),
    6: (200_000, 250_000),
}
YEARS_BEFORE_PROMOTION = {1: 0.5, 2: 2.0, 3: 2.0, 4: 3.0, 5: 3.0}
PROMOTION_RAISE = D("0.1")
YEARLY_RAISE_RANGE = (D("0.02"), D("0.05"))
RESIGNATION_RATES = {1: 0.01, 2: 0.005, 3: 0.005, 4: 0.005, 5: 0.005, 6: 0.005}
LAYOFF_SHARES = {
    1: D("0.35"),
    2: D("0.25"),
    3: D("0.2"),
    4: D("0.1"),
    5: D("0.07"),
    6: D("0.03"),
}
LAYOFF_LIMIT = D("0.2")

# Hiring seasons: the months in each season and its share of annual hires.
SPRING = (3, 4, 5)
FALL = (9, 10, 11)
OFF_SEASON = (1, 2, 6, 7, 8, 12)
SEASON_SHARES = {SPRING: 0.4, FALL: 0.4, OFF_SEASON: 0.2}

# Workload by title: maximum concurrent projects, maximum daily hours and minimum daily hours
# per project, followed by standard working hours.
PROJECT_CAPS = {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6}
DAILY_HOUR_CAPS = {1: D("8"), 2: D("8"), 3: D("7"), 4: D("6"), 5: D("5.5"), 6: D("5")}
MIN_PROJECT_HOURS = {1: D("4"), 2: D("4"), 3: D("3"), 4: D("2.5"), 5: D("2"), 6: D("2")}
HOURS_PER_DAY = 8
HOURS_PER_MONTH = 160
HOURS_PER_YEAR = 2080
PLANNED_HOURS_PER_DAY = 6
WORKING_DAYS_PER_MONTH = 21

# Teams: target title mix, and team size ranges keyed by maximum project duration in months.
TEAM_SHARES = {
    1: D("0.4"),
    2: D("0.3"),
    3: D("0.15"),
    4: D("0.1"),
    5: D("0.04"),
    6: D("0.01"),
}
TEAM_MINIMUMS = {1: 2, 2: 2, 3: 2, 4: 1, 5: 1, 6: 1}
TEAM_SIZE_BANDS = {3: (5, 7), 6: (10, 12), 12: (12, 15)}
DEFAULT_TEAM_SIZE = 10
LEADS_PER_TEAM = 3

# Projects: probabilities of each contract type and duration in months, the months that receive
# a year's extra projects, deliverable limits, and the idle time before a project is cancelled.
PROJECT_TYPE_SHARES = {FIXED: 0.5, TIME_AND_MATERIAL: 0.5}
DURATION_SHARES = {(1, 3): 0.5, (3, 6): 0.3, (6, 12): 0.2}
BUSY_MONTHS = (4, 11)
DELIVERABLES_PER_PROJECT = (3, 7)
MIN_DELIVERABLE_HOURS = 10
IDLE_DAYS_BEFORE_CANCELLING = 120
INVOICE_DELAY_DAYS = (1, 7)

# Pricing: base hourly rates, which double over ten years of experience, and price adjustments.
BASE_RATES = {1: 100, 2: 150, 3: 200, 4: 250, 5: 300, 6: 400}
YEARS_TO_TOP_RATE = 10
FIXED_PRICE_DISCOUNT = D("0.1")
OVERHEAD = D("0.3")
PROFIT_MARGINS = (0.15, 0.3)
BUDGET_BUFFERS = (0.1, 0.3)


class ExpenseCategory(NamedTuple):
    """An expense category, with its percentage of a deliverable's value and its budget range."""

    category: str
    percent: int
    is_billable: bool
    lowest: int
    highest: int


EXPENSE_CATEGORIES = [
    ExpenseCategory("Travel", 15, True, 1_000, 50_000),
    ExpenseCategory("Equipment", 10, False, 2_000, 100_000),
    ExpenseCategory("Software Licenses", 8, True, 1_000, 75_000),
    ExpenseCategory("Training", 5, True, 500, 25_000),
    ExpenseCategory("Subcontractor Fees", 20, True, 5_000, 200_000),
    ExpenseCategory("Client Entertainment", 3, False, 200, 10_000),
    ExpenseCategory("Office Supplies", 2, False, 100, 5_000),
    ExpenseCategory("Telecommunication", 4, True, 500, 15_000),
    ExpenseCategory("Legal and Professional Fees", 5, False, 1_000, 50_000),
    ExpenseCategory("Miscellaneous", 3, False, 200, 10_000),
]
