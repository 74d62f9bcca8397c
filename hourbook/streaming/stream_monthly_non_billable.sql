WITH paid AS (
    SELECT consultant_id, date_trunc('month', effective_date)::DATE AS month_start,
           count(*) AS payment_count
    FROM payroll JOIN consultant USING (consultant_id)
    WHERE effective_date IS NOT NULL GROUP BY ALL
), worked AS (
    SELECT consultant_id, date_trunc('month', work_date)::DATE AS month_start,
           sum(hours_worked) AS total
    FROM timesheet GROUP BY ALL
)
SELECT paid.*, coalesce(total, 0)::DECIMAL(18, 1) AS project_hours,
       greatest(160 - project_hours, 0)::DECIMAL(18, 1) AS non_billable_hours
FROM paid LEFT JOIN worked USING (consultant_id, month_start)
