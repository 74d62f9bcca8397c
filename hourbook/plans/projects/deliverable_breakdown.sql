-- Without the drawn items.
SELECT project_id, planned_hours::DECIMAL(18, 1) AS total_hours, planned_start_date AS first_start
FROM project
WHERE planned_hours >= 70 AND planned_end_date > planned_start_date
