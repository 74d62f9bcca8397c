"""Pure-Python reference implementations of staff and team membership on the as-of date."""

import json
from collections import Counter, defaultdict
from datetime import date

from hourbook.policy import AS_OF
from tests.support import read_records

EXIT_EVENTS = ("Attrition", "Layoff")


def get_latest_records(history: list, as_of: date = AS_OF) -> dict:
    started_rows = [
        r for r in history if r.consultant_id and r.start_date and r.start_date <= as_of
    ]
    return {
        r.consultant_id: r
        for r in sorted(started_rows, key=lambda r: (r.start_date, r.history_id))
    }


def get_staff_titles(history: list, as_of: date = AS_OF) -> dict[str, int]:
    return {
        consultant_id: row.title_level
        for consultant_id, row in get_latest_records(history, as_of).items()
        if row.title_level in range(1, 7) and row.event_type not in EXIT_EVENTS
    }


def get_loads_and_teams(source: str) -> tuple[Counter, dict[int, set]]:
    assignment_counts = Counter()
    teams = defaultdict(set)
    for row in read_records(source, "project_team"):
        if row.consultant_id and (row.start_date or date.max) <= AS_OF <= (
            row.end_date or AS_OF
        ):
            assignment_counts[row.consultant_id] += 1
            teams[row.project_id].add(row.consultant_id)
    return assignment_counts, teams


def get_target_team_sizes(source: str) -> dict[int, int]:
    sizes = defaultdict(lambda: 10)
    for row in read_records(source, "project_document"):
        try:
            size = json.loads(row.custom_data)["target_team_size"]
        except (ValueError, TypeError, KeyError):
            continue
        if type(size) is int:
            sizes[row.project_id] = size
    return sizes
