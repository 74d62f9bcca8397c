WITH latest AS (
    SELECT * FROM title_history
    WHERE consultant_id IS NOT NULL AND start_date <= DATE '2024-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY consultant_id ORDER BY start_date DESC, history_id DESC) = 1
), people AS (
    SELECT l.consultant_id, l.title_level,
           coalesce(l.event_type IN ('Attrition', 'Layoff'), false) AS has_left,
           count(t.assignment_id) FILTER (t.end_date IS NULL OR t.end_date >= DATE '2024-12-31')
               AS active_project_count,
           coalesce(max(t.end_date), min(l.start_date)) AS last_project_date
    FROM latest l
    JOIN consultant c USING (consultant_id)
    LEFT JOIN project_team t ON t.consultant_id = l.consultant_id
        AND t.start_date <= DATE '2024-12-31'
        AND (t.end_date IS NULL OR t.end_date >= DATE '2024-11-01')
    WHERE c.hire_year <= 2024
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY active_project_count, last_project_date, consultant_id)
              AS queue_position
FROM people
