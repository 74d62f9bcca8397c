WITH finished AS (
    SELECT project_id, client_id FROM project
    WHERE project_status IN ('Completed', 'Cancelled') AND actual_end_date <= DATE '2024-12-31'
), packages AS (
    SELECT deliverable_id FROM deliverable SEMI JOIN finished USING (project_id)
), people AS (
    SELECT consultant_id FROM project_team SEMI JOIN finished USING (project_id)
    UNION SELECT consultant_id FROM timesheet SEMI JOIN packages USING (deliverable_id)
), owned AS (
    SELECT 'project' AS source_table, project_id FROM project
    UNION ALL SELECT 'project_team', project_id FROM project_team
    UNION ALL SELECT 'deliverable', project_id FROM deliverable
    UNION ALL SELECT 'billing_rate', project_id FROM billing_rate
    UNION ALL SELECT 'project_expense', project_id FROM project_expense
    UNION ALL SELECT 'project_document', project_id FROM project_document
    UNION ALL SELECT 'survey_answer', project_id FROM survey_answer
), judged AS (
    SELECT source_table, project_id IN (SELECT project_id FROM finished) AS is_named,
           false AS is_copied
    FROM owned
    UNION ALL SELECT 'timesheet', deliverable_id IN (FROM packages), false FROM timesheet
    UNION ALL SELECT 'client', client_id IN (SELECT client_id FROM finished), true FROM client
    UNION ALL SELECT 'consultant', consultant_id IN (FROM people), true FROM consultant
    UNION ALL SELECT 'title_history', consultant_id IN (FROM people), true FROM title_history
)
SELECT source_table, count(is_copied) AS source_rows,
       count(*) FILTER (is_named) AS archived_rows,
       count(is_copied) FILTER (is_copied OR is_named IS NOT TRUE) AS live_rows
FROM (SELECT unnest(['project', 'project_team', 'deliverable', 'billing_rate', 'project_expense',
                     'project_document', 'survey_answer', 'timesheet', 'client', 'consultant',
                     'title_history']) AS source_table)
LEFT JOIN judged USING (source_table)
GROUP BY source_table
