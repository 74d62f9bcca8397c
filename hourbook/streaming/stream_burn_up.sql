WITH lines AS (
    SELECT *, greatest(planned_hours, 0) AS target,
           sum(hours_worked) OVER (PARTITION BY deliverable_id ORDER BY work_date) AS running
    FROM timesheet JOIN deliverable USING (deliverable_id)
    WHERE hours_worked IS NOT NULL AND work_date IS NOT NULL
)
SELECT deliverable_id, sum(hours_worked)::DECIMAL(18, 1) AS actual_hours,
       CASE WHEN actual_hours >= target THEN 'Completed'
            WHEN actual_hours > 0 THEN 'In Progress' ELSE 'Not Started' END AS deliverable_status,
       min(work_date) AS actual_start_date,
       min(work_date) FILTER (running >= target) AS reached_date
FROM lines GROUP BY deliverable_id, target
