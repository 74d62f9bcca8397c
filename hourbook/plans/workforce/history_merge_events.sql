WITH entries AS (
    SELECT consultant_id, start_date, end_date AS own_end, event_type, title_level, salary,
           'history' AS origin, NULL::TIMESTAMP AS recorded_at, history_id AS id
    FROM title_history
    UNION ALL
    SELECT consultant_id, effective_date,
           CASE WHEN event_type IN ('Attrition', 'Layoff') THEN effective_date END,
           event_type, title_level, salary, 'event', recorded_at, event_id
    FROM staff_event
    WHERE event_type IN ('Hire', 'Promotion', 'Continuation', 'Attrition', 'Layoff')
), winners AS (
    SELECT * FROM entries
    WHERE consultant_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY consultant_id, start_date
        ORDER BY origin = 'event' DESC, recorded_at DESC, id DESC) = 1
)
SELECT consultant_id, start_date, least(own_end, lead(start_date) OVER career - 1) AS end_date,
       event_type,
       last_value(title_level IGNORE NULLS) OVER career AS title_level,
       last_value(salary IGNORE NULLS) OVER career AS salary,
       origin
FROM winners
WINDOW career AS (PARTITION BY consultant_id ORDER BY start_date)
