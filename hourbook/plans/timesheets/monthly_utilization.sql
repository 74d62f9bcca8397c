WITH days AS (
    SELECT d::DATE AS day
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
), weekdays AS (
    SELECT day, date_trunc('month', day)::DATE AS month_start,
           (count(*) OVER (PARTITION BY month_start))::INT AS working_days
    FROM days WHERE isodow(day) <= 5
), employed AS (
    SELECT consultant_id, month_start, working_days, count(DISTINCT day)::INT AS employed_days
    FROM title_history
    JOIN weekdays ON day BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
    WHERE consultant_id IS NOT NULL
    GROUP BY ALL
), logged AS (
    SELECT consultant_id, date_trunc('month', work_date)::DATE AS month_start,
           sum(hours_worked) AS total
    FROM timesheet GROUP BY ALL
)
SELECT employed.*, (8 * employed_days)::DECIMAL(18, 1) AS capacity_hours,
       coalesce(total, 0)::DECIMAL(18, 1) AS logged_hours,
       logged_hours::DOUBLE / (8 * employed_days) AS utilization
FROM employed LEFT JOIN logged USING (consultant_id, month_start)
