WITH entries AS (
    SELECT consultant_id, event_type, start_date AS day, title_level, salary, 0 AS kind
    FROM title_history
    QUALIFY row_number() OVER (
        PARTITION BY consultant_id ORDER BY start_date DESC NULLS LAST, history_id DESC) = 1
    UNION ALL BY NAME
    SELECT *, effective_date AS day, 1 AS kind FROM staff_event
    WHERE event_type IN ('Hire', 'Promotion', 'Continuation', 'Attrition', 'Layoff')
), ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY consultant_id ORDER BY day, kind, recorded_at, event_id) AS n
    FROM entries WHERE consultant_id IS NOT NULL AND day IS NOT NULL
)
SELECT consultant_id, last(event_type ORDER BY n) AS last_event_type, max(day) AS last_date,
       arg_max(title_level, n) FILTER (title_level IS NOT NULL) AS title_level,
       arg_max(salary, n) FILTER (salary IS NOT NULL) AS salary,
       coalesce(last_event_type, '') NOT IN ('Attrition', 'Layoff') AS is_employed,
       count(DISTINCT event_id) AS event_count
FROM ordered GROUP BY consultant_id
