SELECT expense_id, expense_date,
       greatest(d.planned_start_date, p.planned_start_date) AS allowed_from,
       least(coalesce(submission_date, due_date), coalesce(actual_end_date, planned_end_date),
             DATE '2024-12-31') AS allowed_to,
       CASE WHEN d.project_id IS DISTINCT FROM e.project_id THEN 'wrong_project'
            WHEN allowed_from >= allowed_to THEN 'empty_period'
            WHEN expense_date < allowed_from THEN 'too_early'
            WHEN expense_date > allowed_to THEN 'too_late' END AS finding
FROM project_expense e
JOIN deliverable d ON d.deliverable_id = e.deliverable_id
JOIN project p ON p.project_id = e.project_id
WHERE expense_date IS NOT NULL AND finding IS NOT NULL
