WITH history_by_day AS (
    SELECT * FROM title_history
    WHERE consultant_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY history_id = max(history_id) OVER (PARTITION BY consultant_id, start_date)
), rates AS (
    SELECT project_id, title_level, arg_max(hourly_rate, billing_rate_id) AS hourly_rate
    FROM billing_rate WHERE hourly_rate IS NOT NULL GROUP BY ALL
), lines AS (
    SELECT d.project_id, t.work_date, t.hours_worked::DECIMAL(20, 1) AS hours_worked,
           h.salary, r.hourly_rate
    FROM (FROM timesheet WHERE work_date IS NOT NULL AND hours_worked IS NOT NULL) t
    JOIN deliverable d USING (deliverable_id)
    ASOF LEFT JOIN history_by_day h
        ON h.consultant_id = t.consultant_id AND t.work_date >= h.start_date
    LEFT JOIN rates r ON r.project_id = d.project_id AND r.title_level = h.title_level
), bookings AS (
    SELECT project_id, work_date AS day, hours_worked, hourly_rate FROM lines
    UNION ALL BY NAME
    SELECT project_id, expense_date AS day, amount FROM project_expense
    WHERE is_billable AND expense_date IS NOT NULL AND amount IS NOT NULL
), invoices AS (
    SELECT project_id, date_trunc('month', day)::DATE AS month_start,
           coalesce(sum(hours_worked) FILTER (hourly_rate IS NOT NULL), 0)::DECIMAL(18, 1) AS billed_hours,
           coalesce(sum(hours_worked) FILTER (hourly_rate IS NULL), 0)::DECIMAL(18, 1) AS unrated_hours,
           coalesce(round(sum(hours_worked * hourly_rate), 2), 0)::DECIMAL(18, 2) AS labor_amount,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS expense_amount
    FROM bookings JOIN project USING (project_id)
    WHERE project_type = 'Time and Material'
    GROUP BY ALL
)
SELECT *, (labor_amount + expense_amount)::DECIMAL(18, 2) AS invoice_total FROM invoices
