-- Without the drawn pay.
WITH RECURSIVE entries AS (
    SELECT consultant_id, start_date, end_date AS own_end, event_type, title_level, salary,
           false AS is_event, NULL::TIMESTAMP AS recorded_at, history_id AS id
    FROM title_history
    UNION ALL
    SELECT consultant_id, effective_date,
           CASE WHEN event_type IN ('Attrition', 'Layoff') THEN effective_date END,
           event_type, title_level, salary, true, recorded_at, event_id
    FROM staff_event
    WHERE event_type IN ('Hire', 'Promotion', 'Continuation', 'Attrition', 'Layoff')
), winners AS (
    SELECT * FROM entries
    WHERE consultant_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY consultant_id, start_date ORDER BY is_event DESC, recorded_at DESC, id DESC) = 1
), merged AS (
    SELECT consultant_id, start_date, is_event AND event_type = 'Hire' AS is_hire,
           least(own_end, lead(start_date) OVER career - 1, DATE '2025-12-31') AS final_day,
           last_value(title_level IGNORE NULLS) OVER career AS title_level,
           last_value(salary IGNORE NULLS) OVER career AS salary
    FROM winners
    WINDOW career AS (PARTITION BY consultant_id ORDER BY start_date)
), staff AS (
    SELECT consultant_id, false AS is_new, hire_year FROM consultant
    UNION ALL
    SELECT consultant_id, true, year(min(start_date))::INT
    FROM merged ANTI JOIN consultant USING (consultant_id)
    WHERE is_hire GROUP BY consultant_id
), payments AS (
    SELECT consultant_id, salary, start_date AS paid_on, final_day FROM merged
    WHERE salary IS NOT NULL AND start_date <= final_day
    UNION ALL
    SELECT * REPLACE ((paid_on + INTERVAL 1 MONTH)::DATE AS paid_on)
    FROM payments p WHERE p.paid_on + INTERVAL 1 MONTH <= final_day
), pay AS (
    SELECT consultant_id, count(*) AS payments, min(paid_on) AS first_payment_date,
           sum((salary::BIGINT * 100 + 6 * sign(salary)) // 12 * 0.01) AS base
    FROM payments WHERE year(paid_on) = 2025 GROUP BY consultant_id
), titles AS (
    SELECT consultant_id, title_level FROM merged WHERE start_date <= DATE '2025-12-31'
    QUALIFY row_number() OVER (PARTITION BY consultant_id ORDER BY start_date DESC) = 1
)
SELECT consultant_id, is_new, hire_year, title_level, coalesce(payments, 0) AS payment_count,
       first_payment_date, coalesce(base, 0)::DECIMAL(18, 2) AS base_pay
FROM staff LEFT JOIN titles USING (consultant_id) LEFT JOIN pay USING (consultant_id)
