WITH targets(source_table, target) AS (VALUES
    ('consultant', 'CONSULTANT'),
    ('title_history', 'CONSULTANT_TITLE_HISTORY'),
    ('staff_event', 'STAFF_EVENT'),
    ('payroll', 'PAYROLL'),
    ('project', 'PROJECT'),
    ('project_team', 'PROJECT_TEAM'),
    ('deliverable', 'DELIVERABLE'),
    ('billing_rate', 'PROJECT_BILLING_RATE'),
    ('timesheet', 'CONSULTANT_DELIVERABLE'),
    ('project_expense', 'PROJECT_EXPENSE'),
    ('survey_answer', 'SURVEY_ANSWER')
)
SELECT target AS table_name, upper(c.column_name) AS column_name, ordinal_position::INT AS column_no,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(c.data_type) END AS data_type
FROM information_schema.columns c JOIN targets ON source_table = c.table_name
UNION ALL VALUES
    ('TITLE', 'TITLE_LEVEL', 1, 'int'),
    ('TITLE', 'TITLE_NAME', 2, 'string'),
    ('BUSINESS_UNIT', 'UNIT_CODE', 1, 'int'),
    ('BUSINESS_UNIT', 'UNIT_NAME', 2, 'string')
