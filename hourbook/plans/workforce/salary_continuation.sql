-- Without the drawn salary.
WITH RECURSIVE latest AS (
    SELECT * FROM title_history
    WHERE consultant_id IS NOT NULL AND start_date <= DATE '2024-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY consultant_id ORDER BY start_date DESC, history_id DESC) = 1
), years AS (
    SELECT consultant_id, title_level, year(start_date) AS y, false AS is_new,
           salary::BIGINT AS salary_low, salary::BIGINT AS salary_high
    FROM latest
    WHERE end_date IS NULL AND salary > 0
      AND coalesce(event_type, '') NOT IN ('Attrition', 'Layoff')
    UNION ALL
    SELECT consultant_id, title_level, y + 1, true, salary_low * 102 // 100, salary_high * 105 // 100
    FROM years WHERE y < 2029
)
SELECT consultant_id, make_date(y, 1, 1) AS start_date,
       CASE WHEN y < 2029 THEN make_date(y, 12, 31) END AS end_date,
       title_level, salary_low, salary_high
FROM years WHERE is_new
