-- Without the drawn amounts.
WITH RECURSIVE payments AS (
    SELECT history_id, consultant_id, start_date, salary, start_date AS effective_date,
           least(end_date, DATE '2024-12-31') AS final_day
    FROM title_history JOIN consultant USING (consultant_id)
    WHERE salary IS NOT NULL AND start_date <= final_day
    UNION ALL
    SELECT * REPLACE ((effective_date + INTERVAL 1 MONTH)::DATE AS effective_date)
    FROM payments p WHERE p.effective_date + INTERVAL 1 MONTH <= final_day
)
SELECT row_number() OVER (ORDER BY effective_date, consultant_id, start_date, history_id) AS payroll_id,
       history_id, consultant_id, effective_date,
       ((salary::BIGINT * 100 + 6 * sign(salary)) // 12 * 0.01)::DECIMAL(18, 2) AS base_amount
FROM payments
