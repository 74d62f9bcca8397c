-- Pay is counted in cents and hours in tenths.
WITH paid AS (
    SELECT consultant_id, date_trunc('month', effective_date)::DATE AS month_start,
           (sum(amount) * 100)::BIGINT AS pay
    FROM payroll
    WHERE consultant_id IS NOT NULL AND amount IS NOT NULL AND effective_date IS NOT NULL
    GROUP BY ALL
), efforts AS (
    SELECT consultant_id, date_trunc('month', work_date)::DATE AS month_start, project_id,
           (sum(hours_worked) * 10)::BIGINT AS worked
    FROM timesheet JOIN deliverable USING (deliverable_id)
    WHERE project_id IS NOT NULL
    GROUP BY ALL HAVING worked > 0
), charges AS (
    SELECT *, sign(pay) * ((2 * abs(pay) * worked + basis) // (2 * basis)
                           - (2 * abs(pay) * worked % (4 * basis) = basis)::INT) AS charge
    FROM (SELECT *, greatest(1600, sum(worked) OVER (PARTITION BY consultant_id, month_start)) AS basis
          FROM paid LEFT JOIN efforts USING (consultant_id, month_start))
), bookings AS (
    SELECT consultant_id, month_start, project_id::VARCHAR AS cost_center, worked, charge
    FROM charges WHERE project_id IS NOT NULL
    UNION ALL
    SELECT consultant_id, month_start, 'non_billable',
           basis - coalesce(sum(worked), 0), pay - coalesce(sum(charge), 0)
    FROM charges GROUP BY consultant_id, month_start, basis, pay
)
SELECT consultant_id, month_start, cost_center,
       (worked::BIGINT * 0.1)::DECIMAL(18, 1) AS charged_hours,
       (charge::BIGINT * 0.01)::DECIMAL(18, 2) AS charged_amount
FROM bookings
