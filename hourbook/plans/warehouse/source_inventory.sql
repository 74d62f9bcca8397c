WITH counted(source_table, target_table, row_count) AS (
    SELECT 'consultant', 'CONSULTANT', count(*) FROM consultant
    UNION ALL SELECT 'title_history', 'CONSULTANT_TITLE_HISTORY', count(*) FROM title_history
    UNION ALL SELECT 'staff_event', 'STAFF_EVENT', count(*) FROM staff_event
    UNION ALL SELECT 'payroll', 'PAYROLL', count(*) FROM payroll
    UNION ALL SELECT 'project', 'PROJECT', count(*) FROM project
    UNION ALL SELECT 'project_team', 'PROJECT_TEAM', count(*) FROM project_team
    UNION ALL SELECT 'deliverable', 'DELIVERABLE', count(*) FROM deliverable
    UNION ALL SELECT 'billing_rate', 'PROJECT_BILLING_RATE', count(*) FROM billing_rate
    UNION ALL SELECT 'timesheet', 'CONSULTANT_DELIVERABLE', count(*) FROM timesheet
    UNION ALL SELECT 'project_expense', 'PROJECT_EXPENSE', count(*) FROM project_expense
    UNION ALL SELECT 'survey_answer', 'SURVEY_ANSWER', count(*) FROM survey_answer
)
SELECT *, row_count = 0 AS is_empty FROM counted
