WITH watched AS (
    SELECT project_id, actual_start_date + 121 AS due FROM project
    WHERE project_status IN ('Not Started', 'In Progress')
      AND actual_start_date <= DATE '2024-12-31'
), lines AS (
    SELECT project_id, due, work_date, hours_worked
    FROM watched JOIN deliverable USING (project_id) JOIN timesheet USING (deliverable_id)
    WHERE hours_worked IS NOT NULL AND work_date <= DATE '2024-12-31'
    UNION ALL SELECT project_id, due, due, NULL FROM watched
), running AS (
    SELECT *,
           coalesce(sum(hours_worked) OVER (PARTITION BY project_id ORDER BY work_date), 0) AS so_far
    FROM lines
)
SELECT project_id, coalesce(sum(hours_worked), 0)::DECIMAL(18, 1) AS actual_hours,
       count(hours_worked) AS line_count,
       min(work_date) FILTER (so_far = 0 AND work_date BETWEEN due AND DATE '2024-12-31')
           AS first_idle_date,
       actual_hours = 0 AND due <= DATE '2024-12-31' AS is_cancelled
FROM running
GROUP BY project_id, due
