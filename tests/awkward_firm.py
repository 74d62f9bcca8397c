"""Generate a small, fully synthetic test firm covering the edge cases the schemas allow.

Values are sampled from short lists of boundary cases, so ties, duplicates, nulls, orphaned
foreign keys and rounding midpoints are common. Ids span a wide range so that they cross the
boundaries of the blocks into which operators split large groups.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hourbook import policy
from hourbook.sources.schemas import ALL_SCHEMAS

DAYS = [date.fromisoformat(text) for text in """
    2022-12-31 2023-01-01 2023-01-02 2023-01-31 2023-03-02 2023-05-30 2023-07-31 2023-10-07
    2024-01-01 2024-02-28 2024-02-29 2024-03-01 2024-03-31 2024-07-02 2024-07-03 2024-09-01
    2024-09-02 2024-10-31 2024-11-01 2024-12-28 2024-12-30 2024-12-31 2025-01-01 2025-01-02
    """.split()]
CAREER_DAYS = [
    date(year, month, 1) for year in range(2014, 2023) for month in (1, 4, 10)
] + DAYS
HOURS = [
    Decimal(x) for x in "-8 -0.5 0 0.1 1 2.5 4 5 5.5 6 7 8 8 8 8.1 24 24.1 80".split()
]
TARGETS = [Decimal(x) for x in "-8 0 0.1 8 8 16 24 40 100 333.3 1000".split()]
AMOUNTS = [
    Decimal(x)
    for x in "-250.5 0 0.01 0.02 0.05 1.01 99.99 100 4750 5250 12345.67".split()
]
PRICES = [
    Decimal(x)
    for x in "-10.05 0 0.05 100.01 25000 99999999.99 100000000 7777.77".split()
]
NAMES = [
    "",
    " ",
    "Ann",
    " Mary  Jo ",
    "Zoë",
    "Zoë",
    "de la\tCruz",
    "Łukasz",
    "李",
    "한국",
    "Йо",
    "𠮷田",
]
TEXTS = [
    "",
    " pad ",
    'a,"b"',
    "two\nlines",
    "dos\r\nline",
    "back\\slash\\",
    "\\N",
    "😀",
    '""x\\""',
]
CATEGORIES = ["Travel", "travel", "", " ", "Equipment", "Training", "Uncategorized"]
EVENTS = [*policy.EVENT_TYPES, *[policy.CONTINUATION] * 4, policy.HIRE, "promotion"]
STATUSES = [policy.NOT_STARTED, policy.IN_PROGRESS, policy.COMPLETED] * 3 + [
    "Cancelled",
    "done",
]
INVALID_DOCUMENTS = [
    "",
    "null",
    "[]",
    "17",
    '{"team": ["C0001"',
    '{"team": []} x',
    "{'team': []}",
    "{}",
]


def write_edge_case_firm(folder: Path, seed: int) -> str:
    """Write every table as a Parquet file and return the folder path."""
    location_ids = [None, 10, 41, 11, 0, 21, 40]
    clients = [
        (key, TEXTS[key], location_id, None, "n/a")
        for key, location_id in enumerate(location_ids, start=2)
    ]
    for name, rows in (_RowGenerator(seed).tables() | {"client": clients}).items():
        schema = to_arrow_schema(ALL_SCHEMAS[name])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.people = [f"C{n:04d}" for n in [*range(1, 70), 9999, 10000, 10001]]
        self.projects = self.ids(60)
        self.deliverables = self.ids(200)

    def tables(self) -> dict[str, list[tuple]]:
        pick = self.pick
        deliverables = [(key, *self.deliverable()) for key in self.deliverables]
        expenses = self.keyed(500, self.expense)
        return {
            "consultant": [(key, *self.consultant()) for key in self.people],
            "title_history": self.keyed(330, self.history_row),
            "staff_event": self.redelivered(self.keyed(150, self.staff_event)),
            "payroll": self.keyed(
                600, lambda: (self.person(), pick(AMOUNTS), pick(DAYS))
            ),
            "project": [(key, *self.project()) for key in self.projects],
            "project_team": self.keyed(190, self.assignment),
            "deliverable": deliverables,
            "billing_rate": self.keyed(
                400, lambda: (self.job(), self.title(), pick(AMOUNTS))
            ),
            "timesheet": self.keyed(2500, self.timesheet_line),
            "project_expense": expenses,
            "project_document": [
                (key, self.document(key, deliverables, expenses))
                for key in [*self.projects[3:], 7]
            ],
            "survey_answer": self.redelivered(self.keyed(900, self.answer)),
        }

    def pick(self, values, nulls=0.05):
        return None if self.random.random() < nulls else self.random.choice(values)

    def hot(self, keys, orphan_keys):
        """Sample a skewed foreign key: about a third hit one hot key and a few are orphaned."""
        return (
            keys[5] if self.random.random() < 0.33 else self.pick([*keys, *orphan_keys])
        )

    def ids(self, count):
        return self.random.sample(range(-20_000, 100_000), count)

    def keyed(self, count, make_row):
        """Generate rows with unique ids. About one in eight duplicates an earlier row's values."""
        rows = []
        for _ in range(count):
            rows.append(
                self.random.choice(rows)
                if rows and self.random.random() < 0.125
                else make_row()
            )
        return [(key, *row) for key, row in zip(self.ids(count), rows)]

    def redelivered(self, rows):
        return rows + self.random.sample(rows, len(rows) // 10)

    def person(self):
        return self.hot(self.people, ["c0001", "C0001 ", "C7777", "<null>"])

    def job(self):
        return self.hot(self.projects, [9_000_000_001])

    def package(self):
        return self.hot(self.deliverables[:120], [9_000_000_002])

    def title(self):
        return self.pick([1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 5, 6, 7, 0])

    def salary(self):
        return self.pick([0, -1200, 60_000, 60_006, 63_637, 150_001])

    def arrival(self):
        midnight = datetime.combine(self.random.choice(DAYS), datetime.min.time())
        return midnight + timedelta(
            microseconds=self.random.choice([0, 0, 1, 86_399_999_999])
        )

    def consultant(self):
        pick = self.pick
        return (
            pick([1, 1, 2, 3, 4, 0, 9]),
            pick(NAMES),
            pick(NAMES),
            "555",
            pick(range(2013, 2026)),
        )

    def history_row(self):
        start = self.pick(CAREER_DAYS)
        end = self.pick(DAYS, nulls=0.35)
        return self.person(), self.title(), start, end, self.pick(EVENTS), self.salary()

    def staff_event(self):
        title = self.pick([self.title()], 0.3)
        salary = self.pick([self.salary()], 0.3)
        return (
            self.person(),
            self.pick(EVENTS),
            self.pick(DAYS),
            title,
            salary,
            self.arrival(),
        )

    def project(self):
        pick = self.pick
        return (
            pick(range(1, 25)),
            pick([1, 1, 2, 3, 9]),
            pick(["Audit", " ", "😀" * 255, "x" * 256]),
            pick([policy.FIXED, policy.TIME_AND_MATERIAL] * 5 + ["fixed", "y" * 101]),
            pick(STATUSES),
            pick(DAYS[:18]),
            pick(DAYS + DAYS[-3:] * 4),
            pick(DAYS),
            pick(DAYS, nulls=0.3),
            pick(PRICES, nulls=0.25),
            pick(PRICES, nulls=0.4),
            pick([-5, 0, 69, 70, 71, 500, 1234, 100_000_000]),
            pick([self.arrival()], nulls=0.2),
        )

    def assignment(self):
        role = self.pick([policy.PROJECT_MANAGER, policy.TEAM_LEAD, policy.TEAM_MEMBER])
        return (
            self.job(),
            self.person(),
            role,
            self.pick(DAYS),
            self.pick(DAYS, nulls=0.4),
        )

    def deliverable(self):
        pick = self.pick
        dates = pick(DAYS), pick(DAYS), pick(DAYS, nulls=0.4), pick(DAYS, nulls=0.5)
        return self.job(), pick(NAMES), *dates, pick(TARGETS)

    def timesheet_line(self):
        return (
            self.person(),
            self.package(),
            self.pick(DAYS),
            self.pick(HOURS),
            self.arrival(),
        )

    def expense(self):
        pick = self.pick
        details = pick(AMOUNTS), pick(TEXTS), pick(CATEGORIES), pick([True, False])
        return self.job(), self.package(), pick(DAYS), *details

    def document(self, project_id, deliverables, expenses):
        if self.random.random() < 0.25:
            return self.pick(INVALID_DOCUMENTS, nulls=0.15)
        deliverable_ids = [str(row[0]) for row in deliverables if row[1] == project_id][
            1:
        ] + ["007"]
        posted_expenses = [
            {"DeliverableID": row[2], "Date": str(row[3]), "Amount": float(row[4])}
            for row in expenses
            if row[1] == project_id and None not in row
        ]
        fields = {
            "team": [self.pick([self.person(), self.person(), 5]) for _ in range(5)],
            "deliverables": {
                key: self.pick([{"target_hours": self.pick([8, 7.95, 8.05, "8"])}, 3])
                for key in deliverable_ids
            },
            "target_hours": self.pick([100, 99.5]),
            "target_team_size": self.pick([-1, 0, 1, 2, 6, 7, 11, 16, 26, 51, 9.5]),
            "predefined_expenses": [
                *posted_expenses[:2],
                *(self.planned_expense() for _ in range(self.random.randrange(8))),
            ],
        }
        for name in list(fields):
            if self.random.random() < 0.12:
                fields[name] = self.pick(["ten", {"a": 1}, [], True], nulls=0.2)
            elif self.random.random() < 0.08:
                fields[name.upper()] = fields.pop(name)
        return json.dumps(fields, indent=self.pick([2], nulls=0.8))

    def planned_expense(self):
        pick = self.pick
        entry = {
            "DeliverableID": pick([self.package()] * 8 + ["12", 1.5]),
            "Amount": pick([100, 1.005, -2.675, 0.1, 250.25, 33.33, "5", True]),
            "Description": pick([*TEXTS, 3]),
            "Category": pick([*CATEGORIES, ["Travel"]]),
            "IsBillable": pick([True, False, "true", 1]),
            "Date": pick(
                [*map(str, DAYS), "2024-02-30", "2024-1-5", "2024-01-05 ", 20240105]
            ),
        }
        return pick([entry] * 12 + [7])

    def answer(self):
        question = self.pick(["Q1", "Q2", "Q3", "Q4"] * 4 + ["q1", "Q5"])
        ratings = [*"12345" * 4, "n/a", " 4", "4.5", "4\n", "0", "", "٤"]
        value = self.pick(ratings if question in ("Q1", "Q2") else TEXTS)
        return (
            self.job(),
            self.pick(["10001", "10002"]),
            question,
            value,
            self.arrival(),
        )
