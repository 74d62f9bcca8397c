WITH months AS (
    SELECT m::DATE AS month_start
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)
), salaries AS (
    SELECT consultant_id, month_start,
           ((min(salary)::BIGINT * 95 + 6 * sign(min(salary))) // 12 * 0.01)::DECIMAL(18, 2)
               AS lowest_allowed,
           ((max(salary)::BIGINT * 105 + 6 * sign(max(salary))) // 12 * 0.01)::DECIMAL(18, 2)
               AS highest_allowed
    FROM title_history
    JOIN months ON greatest(start_date, month_start) <= least(end_date, last_day(month_start))
    WHERE consultant_id IS NOT NULL AND salary IS NOT NULL AND start_date IS NOT NULL
    GROUP BY ALL
), paid AS (
    SELECT consultant_id, month_start, count(*) AS payments, sum(amount) AS total
    FROM payroll JOIN months ON month_start = date_trunc('month', effective_date)
    WHERE consultant_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT consultant_id, month_start,
       CASE WHEN payments IS NULL THEN 'unpaid'
            WHEN lowest_allowed IS NULL THEN 'not_employed'
            WHEN total < lowest_allowed THEN 'underpaid'
            WHEN total > highest_allowed THEN 'overpaid' END AS finding,
       coalesce(payments, 0) AS payment_count, coalesce(total, 0)::DECIMAL(18, 2) AS paid_amount,
       lowest_allowed, highest_allowed
FROM salaries FULL JOIN paid USING (consultant_id, month_start)
WHERE finding IS NOT NULL
