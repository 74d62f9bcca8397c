-- Without the invoice dates, of which the new ones are drawn.
WITH completed AS (
    SELECT * FROM project WHERE project_status = 'Completed' AND actual_end_date IS NOT NULL
)
SELECT 'assignment' AS record_type, assignment_id AS record_id, project_id,
       actual_end_date AS closed_date, false AS invoice_added
FROM project_team JOIN completed USING (project_id)
WHERE end_date IS NULL
UNION ALL
SELECT 'deliverable', deliverable_id, project_id, coalesce(submission_date, actual_end_date),
       coalesce(project_type = 'Fixed', false) AND invoiced_date IS NULL AS invoice_added
FROM deliverable JOIN completed USING (project_id)
WHERE submission_date IS NULL OR invoice_added
