-- Without the prediction.
SELECT project_id, p.planned_hours, sum(hours_worked)::DECIMAL(18, 1) AS actual_hours
FROM project p JOIN deliverable USING (project_id) JOIN timesheet USING (deliverable_id)
WHERE project_status = 'Completed' AND actual_end_date >= DATE '2024-01-01' AND p.planned_hours > 0
GROUP BY ALL HAVING actual_hours > 0
