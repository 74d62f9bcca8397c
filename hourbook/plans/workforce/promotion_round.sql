WITH RECURSIVE latest AS (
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
), by_share AS (
    SELECT title_level,
           greatest(1, trunc(trunc((SELECT count(*) FROM staff) * 1.25) * share))::BIGINT AS slots
    FROM (VALUES (1, 0.25), (2, 0.3), (3, 0.25), (4, 0.12), (5, 0.06), (6, 0.02)) t(title_level, share)
), ladder AS (
    SELECT title_level, slots AS widened, slots FROM by_share WHERE title_level = 1
    UNION ALL
    SELECT s.title_level, greatest(s.slots, l.widened * 3 // 10),
           greatest(s.slots, l.widened * 3 // 10) + l.slots // 10
    FROM ladder l JOIN by_share s ON s.title_level = l.title_level + 1
), plan AS (
    SELECT title_level, slots, count(consultant_id) AS headcount
    FROM ladder LEFT JOIN staff USING (title_level)
    GROUP BY ALL
)
SELECT r.consultant_id, r.role_start, p.title_level AS new_title_level,
       greatest(coalesce(r.salary, 0)::BIGINT * 11 // 10,
                [70000, 90000, 120000, 150000, 200000][r.title_level])::BIGINT AS minimum_salary
FROM roles r JOIN plan p ON p.title_level = r.title_level + 1
WHERE DATE '2025-01-01' - r.role_start >= [0.5, 2, 2, 3, 3][r.title_level] * 365.25
QUALIFY row_number() OVER (PARTITION BY r.title_level ORDER BY r.consultant_id)
        <= p.slots - p.headcount
