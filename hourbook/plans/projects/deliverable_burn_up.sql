WITH days AS (
    SELECT deliverable_id, work_date, greatest(planned_hours, 0) AS target,
           sum(hours_worked)::DECIMAL(18, 1) AS day_hours,
           (sum(sum(hours_worked)) OVER (PARTITION BY deliverable_id ORDER BY work_date))::DECIMAL(18, 1)
               AS running_hours
    FROM timesheet JOIN deliverable USING (deliverable_id)
    WHERE work_date IS NOT NULL AND hours_worked IS NOT NULL
    GROUP BY deliverable_id, work_date, planned_hours
)
SELECT deliverable_id, work_date, day_hours, running_hours,
       greatest(target - running_hours, 0) AS remaining_hours,
       (CASE WHEN running_hours >= target THEN 100
             WHEN running_hours > 0 THEN (running_hours * 1000)::BIGINT // (target * 10)::BIGINT
             ELSE 0 END)::INT AS progress,
       row_number() OVER (PARTITION BY deliverable_id ORDER BY work_date) = 1 AS is_first_day,
       running_hours >= target AND row_number() OVER (
           PARTITION BY deliverable_id, running_hours >= target ORDER BY work_date) = 1
           AS is_completion_day
FROM days
