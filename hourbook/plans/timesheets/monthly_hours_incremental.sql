SELECT consultant_id, date_trunc('month', work_date)::DATE AS month_start,
       sum(hours_worked)::DECIMAL(18, 1) AS total_hours, count(*) AS line_count,
       coalesce(sum(hours_worked) FILTER (recorded_at::DATE > last_day(work_date)), 0)::DECIMAL(18, 1)
           AS late_hours,
       max(CASE WHEN recorded_at < TIMESTAMP '2024-11-01' THEN 0
                WHEN recorded_at < TIMESTAMP '2024-12-01' THEN 1
                WHEN recorded_at < TIMESTAMP '2025-01-01' THEN 2
                ELSE 3 END) AS last_batch
FROM timesheet
WHERE consultant_id IS NOT NULL AND work_date IS NOT NULL AND hours_worked IS NOT NULL
GROUP BY ALL
