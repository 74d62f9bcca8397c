WITH months AS (
    SELECT m::DATE AS month_start
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)
), history_by_day AS (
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
), fractions AS (
    SELECT d.*, p.price,
           (p.price::DECIMAL(30, 2) * 100)::HUGEINT * (d.planned_hours * 10)::HUGEINT AS n,
           nullif(sum((d.planned_hours * 10)::HUGEINT) OVER (PARTITION BY project_id), 0) AS total
    FROM deliverable d JOIN project p USING (project_id)
    WHERE p.project_type = 'Fixed' AND p.price IS NOT NULL AND d.planned_hours IS NOT NULL
), worth AS (
    -- In whole cents: round half up, then step back where an exact half went to an odd cent.
    SELECT *, (sign(n) * sign(total) * (
               (2 * abs(n) + abs(total)) // (2 * abs(total))
               - ((2 * abs(n)) % (4 * abs(total)) = abs(total))::INT
           ))::DECIMAL(20, 0) * 0.01 AS worth
    FROM fractions
), billed AS (
    SELECT project_id, date_trunc('month', work_date) AS day,
           round(sum(hours_worked * hourly_rate), 2) AS amount
    FROM lines GROUP BY ALL
    UNION ALL
    SELECT project_id, expense_date, amount FROM project_expense WHERE is_billable
), bookings AS (
    SELECT unit_code AS unit, day, amount AS by_time
    FROM billed JOIN project USING (project_id) WHERE project_type = 'Time and Material'
    UNION ALL BY NAME
    SELECT unit_code AS unit, invoiced_date AS day, worth AS by_price
    FROM worth JOIN project USING (project_id)
    UNION ALL BY NAME
    SELECT unit_code AS unit, effective_date AS day, amount AS pay
    FROM payroll JOIN consultant USING (consultant_id)
    UNION ALL BY NAME
    SELECT unit_code AS unit, expense_date AS day, amount AS spent
    FROM project_expense JOIN project USING (project_id)
    UNION ALL BY NAME
    SELECT unnest([1, 2, 3, 4]) AS unit, month_start AS day FROM months
), totals AS (
    SELECT CASE WHEN unit BETWEEN 1 AND 4 THEN unit ELSE 1 END AS unit_code, month_start,
           coalesce(sum(by_time), 0)::DECIMAL(18, 2) AS time_revenue,
           coalesce(sum(by_price), 0)::DECIMAL(18, 2) AS fixed_revenue,
           coalesce(sum(pay), 0)::DECIMAL(18, 2) AS payroll_cost,
           coalesce(sum(spent), 0)::DECIMAL(18, 2) AS expense_cost
    FROM bookings JOIN months ON month_start = date_trunc('month', day)
    GROUP BY ALL
)
SELECT *, (time_revenue + fixed_revenue - payroll_cost - expense_cost)::DECIMAL(18, 2) AS month_result,
       (sum(month_result) OVER (PARTITION BY unit_code, year(month_start) ORDER BY month_start)
       )::DECIMAL(18, 2) AS year_to_date
FROM totals
