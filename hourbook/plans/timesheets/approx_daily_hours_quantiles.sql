-- Without the estimated quantiles.
WITH totals AS (
    SELECT consultant_id, work_date, sum(hours_worked)::DECIMAL(18, 1) AS total
    FROM timesheet
    WHERE consultant_id IS NOT NULL AND work_date IS NOT NULL AND hours_worked IS NOT NULL
    GROUP BY ALL
)
SELECT date_trunc('month', work_date)::DATE AS month_start, count(*) AS person_days,
       max(total) AS max_hours
FROM totals GROUP BY ALL
