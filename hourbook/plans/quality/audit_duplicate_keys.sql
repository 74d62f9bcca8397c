WITH keys(table_name, key_kind, parts) AS (
    SELECT 'consultant', 'primary', [consultant_id::VARCHAR] FROM consultant
    UNION ALL SELECT 'title_history', 'primary', [history_id::VARCHAR] FROM title_history
    UNION ALL SELECT 'staff_event', 'primary', [event_id::VARCHAR] FROM staff_event
    UNION ALL SELECT 'payroll', 'primary', [payroll_id::VARCHAR] FROM payroll
    UNION ALL SELECT 'project', 'primary', [project_id::VARCHAR] FROM project
    UNION ALL SELECT 'project_team', 'primary', [assignment_id::VARCHAR] FROM project_team
    UNION ALL SELECT 'deliverable', 'primary', [deliverable_id::VARCHAR] FROM deliverable
    UNION ALL SELECT 'billing_rate', 'primary', [billing_rate_id::VARCHAR] FROM billing_rate
    UNION ALL SELECT 'timesheet', 'primary', [timesheet_id::VARCHAR] FROM timesheet
    UNION ALL SELECT 'project_expense', 'primary', [expense_id::VARCHAR] FROM project_expense
    UNION ALL SELECT 'project_document', 'primary', [project_id::VARCHAR] FROM project_document
    UNION ALL SELECT 'survey_answer', 'primary', [answer_id::VARCHAR] FROM survey_answer
    UNION ALL SELECT 'title_history', 'natural',
        [consultant_id::VARCHAR, start_date::VARCHAR] FROM title_history
    UNION ALL SELECT 'payroll', 'natural',
        [consultant_id::VARCHAR, effective_date::VARCHAR] FROM payroll
    UNION ALL SELECT 'project_team', 'natural',
        [project_id::VARCHAR, consultant_id::VARCHAR] FROM project_team
    UNION ALL SELECT 'billing_rate', 'natural',
        [project_id::VARCHAR, title_level::VARCHAR] FROM billing_rate
    UNION ALL SELECT 'timesheet', 'natural',
        [consultant_id::VARCHAR, deliverable_id::VARCHAR, work_date::VARCHAR] FROM timesheet
)
SELECT table_name, key_kind,
       array_to_string([coalesce(part, '<null>') FOR part IN parts], '|') AS key_value,
       count(*) AS row_count, bool_or(list_count(parts) < len(parts)) AS has_null
FROM keys GROUP BY ALL HAVING row_count > 1 OR has_null
