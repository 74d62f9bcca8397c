"""Structured Streaming jobs that incrementally update tables as files arrive in a source folder.

Each job resumes from its checkpoint in the output folder. Results must be independent of
micro-batch boundaries, so watermarks are never allowed to drop rows. Aggregates that grow with the
data are stored in layered output tables, to which each batch appends only its own rows. Spark's
state store is used only for state that needs timeouts.

The functions below read those tables, even from another session while the stream is running. Each
call returns a snapshot as of the last completed batch; call it again to see newer data.
"""

from hourbook.streaming.hours import (
    read_burn_up,
    read_daily_hours,
    read_monthly_non_billable,
)
from hourbook.streaming.idle import read_idle_projects
from hourbook.streaming.ingest import read_ingest_receipts
from hourbook.streaming.satisfaction import read_survey_scores
from hourbook.streaming.settled import read_settled_hours
from hourbook.streaming.staff import read_current_staff

__all__ = [
    "read_burn_up",
    "read_current_staff",
    "read_daily_hours",
    "read_idle_projects",
    "read_ingest_receipts",
    "read_monthly_non_billable",
    "read_settled_hours",
    "read_survey_scores",
]
