WITH RECURSIVE spent AS (
    SELECT unit_code, date_trunc('month', expense_date)::DATE AS month_start, sum(amount) AS total
    FROM project_expense JOIN project USING (project_id)
    WHERE amount IS NOT NULL AND expense_date IS NOT NULL AND unit_code IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT unit_code, generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) AS span
    FROM spent GROUP BY ALL
), months AS (
    SELECT unit_code, month_start, coalesce(total, 0)::DECIMAL(18, 2) AS month_amount,
           row_number() OVER (PARTITION BY unit_code ORDER BY month_start) AS n
    FROM (SELECT unit_code, unnest(span)::DATE AS month_start FROM spans)
    LEFT JOIN spent USING (unit_code, month_start)
), carried AS (
    SELECT *, 2 * month_amount::DOUBLE AS carried_amount FROM months WHERE n = 1
    UNION ALL
    SELECT m.*, m.month_amount + c.carried_amount / 2
    FROM carried c JOIN months m ON m.unit_code = c.unit_code AND m.n = c.n + 1
)
SELECT unit_code, month_start, month_amount,
       (sum(month_amount) OVER (PARTITION BY unit_code ORDER BY n))::DECIMAL(18, 2) AS running_amount,
       carried_amount,
       (month_amount - avg(month_amount::DOUBLE) OVER unit)
           / nullif(stddev_samp(month_amount) OVER unit, 0) AS z_score,
       coalesce(abs(z_score) > 2, false) AS is_outlier
FROM carried
WINDOW unit AS (PARTITION BY unit_code)
