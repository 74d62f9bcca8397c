WITH lines AS (
    SELECT deliverable_id, consultant_id, work_date, hours_worked,
           greatest(0, least(hours_worked, coalesce(planned_hours, 0) + hours_worked
               - sum(hours_worked) OVER (PARTITION BY deliverable_id ORDER BY work_date, timesheet_id)
           )) AS covered
    FROM timesheet JOIN deliverable USING (deliverable_id)
    WHERE consultant_id IS NOT NULL AND work_date IS NOT NULL AND hours_worked > 0
)
SELECT deliverable_id, consultant_id, sum(covered)::DECIMAL(18, 1) AS within_plan_hours,
       sum(hours_worked - covered)::DECIMAL(18, 1) AS overrun_hours,
       min(work_date) FILTER (covered < hours_worked) AS first_overrun_date
FROM lines GROUP BY ALL
