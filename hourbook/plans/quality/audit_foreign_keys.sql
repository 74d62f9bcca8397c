WITH counted(child_table, child_column, row_count, filled, orphan_rows, orphan_values) AS (
    SELECT 'consultant', 'unit_code', count(*), count(v), count(orphan), count(DISTINCT orphan)
    FROM (SELECT unit_code AS v,
                 if(v BETWEEN 1 AND 4, NULL, v) AS orphan FROM consultant)
    UNION ALL
    SELECT 'title_history', 'consultant_id', count(*), count(v), count(orphan), count(DISTINCT orphan)
    FROM (SELECT consultant_id AS v,
                 if(v IN (SELECT consultant_id FROM consultant), NULL, v) AS orphan FROM title_history)
    UNION ALL
    SELECT 'title_history', 'title_level', count(*), count(v), count(orphan), count(DISTINCT orphan)
    FROM (SELECT title_level AS v,
                 if(v BETWEEN 1 AND 6, NULL, v) AS orphan FROM title_history)
    UNION ALL
    SELECT 'payroll', 'consultant_id', count(*), count(v), count(orphan), count(DISTINCT orphan)
    FROM (SELECT consultant_id AS v,
                 if(v IN (SELECT consultant_id FROM consultant), NULL, v) AS orphan FROM payroll)
    UNION ALL
    SELECT 'project', 'unit_code', count(*), count(v), count(orphan), count(DISTINCT orphan)
    FROM (SELECT unit_code AS v,
                 if(v BETWEEN 1 AND 4, NULL, v) AS orphan FROM project)
    UNION ALL
    SELECT 'project_team', 'project_id', count(*), count(v), count(orphan), count(DISTINCT orphan)
    FROM (SELECT project_id AS v,
                 if(v IN (SELECT project_id FROM project), NULL, v) AS orphan FROM project_team)
    UNION ALL
    SELECT 'project_team', 'consultant_id', count(*), count(v), count(orphan), count(DISTINCT orphan)
    FROM (SELECT consultant_id AS v,
                 if(v IN (SELECT consultant_id FROM consultant), NULL, v) AS orphan FROM project_team)
    UNION ALL
    SELECT 'deliverable', 'project_id', count(*), count(v), count(orphan), count(DISTINCT orphan)
    FROM (SELECT project_id AS v,
                 if(v IN (SELECT project_id FROM project), NULL, v) AS orphan FROM deliverable)
    UNION ALL
    SELECT 'billing_rate', 'project_id', count(*), count(v), count(orphan), count(DISTINCT orphan)
    FROM (SELECT project_id AS v,
                 if(v IN (SELECT project_id FROM project), NULL, v) AS orphan FROM billing_rate)
    UNION ALL
    SELECT 'billing_rate', 'title_level', count(*), count(v), count(orphan), count(DISTINCT orphan)
    FROM (SELECT title_level AS v,
                 if(v BETWEEN 1 AND 6, NULL, v) AS orphan FROM billing_rate)
    UNION ALL
    SELECT 'timesheet', 'consultant_id', count(*), count(v), count(orphan), count(DISTINCT orphan)
    FROM (SELECT consultant_id AS v,
                 if(v IN (SELECT consultant_id FROM consultant), NULL, v) AS orphan FROM timesheet)
    UNION ALL
    SELECT 'timesheet', 'deliverable_id', count(*), count(v), count(orphan), count(DISTINCT orphan)
    FROM (SELECT deliverable_id AS v,
                 if(v IN (SELECT deliverable_id FROM deliverable), NULL, v) AS orphan FROM timesheet)
    UNION ALL
    SELECT 'project_expense', 'project_id', count(*), count(v), count(orphan), count(DISTINCT orphan)
    FROM (SELECT project_id AS v,
                 if(v IN (SELECT project_id FROM project), NULL, v) AS orphan FROM project_expense)
    UNION ALL
    SELECT 'project_expense', 'deliverable_id', count(*), count(v), count(orphan), count(DISTINCT orphan)
    FROM (SELECT deliverable_id AS v,
                 if(v IN (SELECT deliverable_id FROM deliverable), NULL, v) AS orphan FROM project_expense)
    UNION ALL
    SELECT 'project_document', 'project_id', count(*), count(v), count(orphan), count(DISTINCT orphan)
    FROM (SELECT project_id AS v,
                 if(v IN (SELECT project_id FROM project), NULL, v) AS orphan FROM project_document)
)
SELECT child_table, child_column, row_count, row_count - filled AS null_rows, orphan_rows, orphan_values
FROM counted
