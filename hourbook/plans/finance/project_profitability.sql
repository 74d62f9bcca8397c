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
), labor AS (
    SELECT project_id, sum(hours_worked) AS worked,
           sum(hours_worked) FILTER (salary IS NULL) AS uncosted,
           (sum(hours_worked * salary) * 130)::BIGINT AS yearly_cents,
           sum(hours_worked * hourly_rate) AS fees
    FROM lines GROUP BY ALL
), expenses AS (
    SELECT project_id, sum(amount) AS spent, sum(amount) FILTER (is_billable) AS recharged
    FROM project_expense GROUP BY ALL
)
SELECT project_id, coalesce(worked, 0)::DECIMAL(18, 1) AS total_hours,
       coalesce(uncosted, 0)::DECIMAL(18, 1) AS uncosted_hours,
       coalesce((yearly_cents + 1040 * sign(yearly_cents)) // 2080 * 0.01, 0)::DECIMAL(18, 2) AS labor_cost,
       coalesce(spent, 0)::DECIMAL(18, 2) AS expense_cost,
       (CASE WHEN project_type = 'Fixed' THEN price
             ELSE round(coalesce(fees, 0) + coalesce(recharged, 0), 2) END)::DECIMAL(18, 2) AS revenue,
       (revenue - labor_cost - expense_cost)::DECIMAL(18, 2) AS profit
FROM project LEFT JOIN labor USING (project_id) LEFT JOIN expenses USING (project_id)
WHERE project_type IN ('Fixed', 'Time and Material')
