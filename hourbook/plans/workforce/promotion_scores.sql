WITH latest AS (
    SELECT * FROM title_history
    WHERE consultant_id IS NOT NULL AND start_date <= DATE '2024-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY consultant_id ORDER BY start_date DESC, history_id DESC) = 1
), staff AS (
    SELECT * FROM latest
    WHERE title_level BETWEEN 1 AND 6 AND coalesce(event_type, '') NOT IN ('Attrition', 'Layoff')
), roles AS (
    SELECT s.consultant_id, s.title_level, s.salary,
           coalesce(max(h.start_date) FILTER (h.event_type IN ('Hire', 'Promotion')),
                    min(h.start_date)) AS role_start
    FROM staff s
    JOIN title_history h USING (consultant_id, title_level)
    WHERE h.start_date <= DATE '2024-12-31'
    GROUP BY ALL
), measured AS (
    SELECT consultant_id, title_level, role_start,
           (DATE '2025-01-01' - role_start) / 365.25::DOUBLE AS years_in_role,
           coalesce(2025 - hire_year, 0) AS tenure_years,
           [0.5, 2, 2, 3, 3][title_level] AS minimum
    FROM roles LEFT JOIN consultant USING (consultant_id)
)
SELECT * EXCLUDE (minimum),
       CASE WHEN years_in_role >= minimum
            THEN 0.5 + 0.05 * (title_level - 1) + least(0.4, 0.1 * (years_in_role - minimum))
                 + least(0.2, 0.02 * tenure_years)
            ELSE 0 END::DOUBLE AS promotion_score
FROM measured
