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
)
SELECT growth_percent, consultant_id, title_level, role_start,
       (SELECT count(*) FROM staff) * least(-growth_percent, 20) // 100
           * [35, 25, 20, 10, 7, 3][title_level] // 100 AS quota,
       row_number() OVER (
           PARTITION BY growth_percent, title_level
           ORDER BY role_start DESC, consultant_id) AS pick_no
FROM (SELECT *, unnest([-6, -30]) AS growth_percent FROM roles)
QUALIFY pick_no <= quota
