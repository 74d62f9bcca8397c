SELECT p.payroll_id, p.consultant_id, p.effective_date,
       strftime(p.effective_date, '%Y-%m') AS year_month,
       coalesce(sum(t.hours_worked), 0)::DECIMAL(18, 1) AS project_hours,
       greatest(160 - coalesce(sum(t.hours_worked), 0), 0)::DECIMAL(18, 1) AS non_billable_hours,
       c.first_name, c.last_name
FROM payroll p
JOIN consultant c USING (consultant_id)
LEFT JOIN timesheet t ON t.consultant_id = p.consultant_id
    AND date_trunc('month', t.work_date) = date_trunc('month', p.effective_date)
GROUP BY ALL
