WITH months AS (
    SELECT m::DATE AS month_start
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)
), titles AS (
    SELECT * FROM months JOIN title_history ON start_date <= month_start
    WHERE consultant_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY month_start, consultant_id ORDER BY start_date DESC, history_id DESC) = 1
), managers AS (
    SELECT m.month_start, m.consultant_id, m.title_level, count(t.assignment_id) AS held
    FROM titles m
    LEFT JOIN project_team t ON t.consultant_id = m.consultant_id
        AND m.month_start BETWEEN t.start_date AND coalesce(t.end_date, DATE '9999-12-31')
    WHERE m.title_level BETWEEN 4 AND 6 AND coalesce(m.event_type, '') NOT IN ('Attrition', 'Layoff')
    GROUP BY ALL
), totals AS (
    SELECT month_start, count(consultant_id) AS manager_count,
           coalesce(sum(held), 0)::BIGINT AS total_load,
           sum(greatest(title_level - held, 0))::BIGINT AS spare_capacity,
           (SELECT count(*) FROM project
            WHERE date_trunc('month', planned_start_date) = month_start) AS planned_starts
    FROM months LEFT JOIN managers USING (month_start)
    GROUP BY month_start
)
SELECT *, least(planned_starts, spare_capacity) AS adjusted_target FROM totals
