SELECT consultant_id, work_date, sum(hours_worked)::DECIMAL(18, 1) AS total_hours,
       count(*) AS line_count, max(recorded_at) AS last_recorded_at
FROM timesheet
WHERE consultant_id IS NOT NULL AND hours_worked IS NOT NULL AND recorded_at::DATE - work_date <= 30
GROUP BY ALL
