"""Schemas of the firm's tables.

The first column is the primary key. All other columns are nullable, and foreign keys may be
orphaned.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_STRING = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()
_MONEY = DecimalType(18, 2)
_HOURS = DecimalType(18, 1)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "consultant": _table(
        consultant_id=_STRING,
        unit_code=_INT,
        first_name=_STRING,
        last_name=_STRING,
        contact=_STRING,
        hire_year=_INT,
    ),
    "title_history": _table(
        history_id=_ID,
        consultant_id=_STRING,
        title_level=_INT,
        start_date=_DATE,
        end_date=_DATE,
        event_type=_STRING,
        salary=_INT,
    ),
    "staff_event": _table(
        event_id=_ID,
        consultant_id=_STRING,
        event_type=_STRING,
        effective_date=_DATE,
        title_level=_INT,
        salary=_INT,
        recorded_at=_TIMESTAMP,
    ),
    "payroll": _table(
        payroll_id=_ID, consultant_id=_STRING, amount=_MONEY, effective_date=_DATE
    ),
    "project": _table(
        project_id=_ID,
        client_id=_ID,
        unit_code=_INT,
        project_name=_STRING,
        project_type=_STRING,
        project_status=_STRING,
        planned_start_date=_DATE,
        planned_end_date=_DATE,
        actual_start_date=_DATE,
        actual_end_date=_DATE,
        price=_MONEY,
        estimated_budget=_MONEY,
        planned_hours=_INT,
        created_at=_TIMESTAMP,
    ),
    "project_team": _table(
        assignment_id=_ID,
        project_id=_ID,
        consultant_id=_STRING,
        team_role=_STRING,
        start_date=_DATE,
        end_date=_DATE,
    ),
    "deliverable": _table(
        deliverable_id=_ID,
        project_id=_ID,
        deliverable_name=_STRING,
        planned_start_date=_DATE,
        due_date=_DATE,
        submission_date=_DATE,
        invoiced_date=_DATE,
        planned_hours=_HOURS,
    ),
    "billing_rate": _table(
        billing_rate_id=_ID, project_id=_ID, title_level=_INT, hourly_rate=_MONEY
    ),
    "timesheet": _table(
        timesheet_id=_ID,
        consultant_id=_STRING,
        deliverable_id=_ID,
        work_date=_DATE,
        hours_worked=_HOURS,
        recorded_at=_TIMESTAMP,
    ),
    "project_expense": _table(
        expense_id=_ID,
        project_id=_ID,
        deliverable_id=_ID,
        expense_date=_DATE,
        amount=_MONEY,
        description=_STRING,
        category=_STRING,
        is_billable=BooleanType(),
    ),
    "project_document": _table(project_id=_ID, custom_data=_STRING),
    "survey_answer": _table(
        answer_id=_ID,
        project_id=_ID,
        response_id=_STRING,
        question_id=_STRING,
        response_value=_STRING,
        recorded_at=_TIMESTAMP,
    ),
}

# The client table is excluded from SCHEMAS so that general loads and audits skip it.
ALL_SCHEMAS = SCHEMAS | {
    "client": _table(
        client_id=_ID,
        client_name=_STRING,
        location_code=_INT,
        phone=_STRING,
        email=_STRING,
    )
}

# Feeds that may redeliver rows as exact duplicates. Keys are unique in all other tables.
REDELIVERED_TABLES = ("staff_event", "survey_answer")

# Columns derived by the jobs. They are present in working copies and optional in sources.
_DERIVED_SCHEMAS = {
    "project": _table(actual_hours=_HOURS, progress=_INT),
    "deliverable": _table(
        deliverable_status=_STRING, progress=_INT, deliverable_price=_MONEY
    ),
}


def working_schema(table_name: str) -> StructType:
    """Return a table's source schema with its derived columns appended."""
    return StructType([*ALL_SCHEMAS[table_name], *_DERIVED_SCHEMAS.get(table_name, [])])


def primary_key(table_name: str) -> str:
    """Return the name of a table's primary key column."""
    return ALL_SCHEMAS[table_name].names[0]
