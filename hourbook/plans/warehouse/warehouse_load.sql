WITH counted(source_table, target_table, rows_loaded, distinct_keys, null_cells) AS (
    SELECT 'consultant', 'CONSULTANT', count(*), count(DISTINCT #1),
           sum(len(cells) - list_count(cells))
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM consultant)
    UNION ALL
    SELECT 'title_history', 'CONSULTANT_TITLE_HISTORY', count(*), count(DISTINCT #1),
           sum(len(cells) - list_count(cells))
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM title_history)
    UNION ALL
    SELECT 'staff_event', 'STAFF_EVENT', count(*), count(DISTINCT #1),
           sum(len(cells) - list_count(cells))
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM staff_event)
    UNION ALL
    SELECT 'payroll', 'PAYROLL', count(*), count(DISTINCT #1),
           sum(len(cells) - list_count(cells))
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM payroll)
    UNION ALL
    SELECT 'project', 'PROJECT', count(*), count(DISTINCT #1),
           sum(len(cells) - list_count(cells))
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM project)
    UNION ALL
    SELECT 'project_team', 'PROJECT_TEAM', count(*), count(DISTINCT #1),
           sum(len(cells) - list_count(cells))
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM project_team)
    UNION ALL
    SELECT 'deliverable', 'DELIVERABLE', count(*), count(DISTINCT #1),
           sum(len(cells) - list_count(cells))
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM deliverable)
    UNION ALL
    SELECT 'billing_rate', 'PROJECT_BILLING_RATE', count(*), count(DISTINCT #1),
           sum(len(cells) - list_count(cells))
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM billing_rate)
    UNION ALL
    SELECT 'timesheet', 'CONSULTANT_DELIVERABLE', count(*), count(DISTINCT #1),
           sum(len(cells) - list_count(cells))
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM timesheet)
    UNION ALL
    SELECT 'project_expense', 'PROJECT_EXPENSE', count(*), count(DISTINCT #1),
           sum(len(cells) - list_count(cells))
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM project_expense)
    UNION ALL
    SELECT 'survey_answer', 'SURVEY_ANSWER', count(*), count(DISTINCT #1),
           sum(len(cells) - list_count(cells))
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM survey_answer)
)
SELECT source_table, target_table,
       CASE WHEN rows_loaded = 0 THEN 'skipped' ELSE 'loaded' END AS load_status,
       rows_loaded, distinct_keys, coalesce(null_cells, 0)::BIGINT AS null_cells
FROM counted
