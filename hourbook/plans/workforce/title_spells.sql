WITH kept AS (
    SELECT * FROM title_history
    WHERE consultant_id IS NOT NULL AND start_date IS NOT NULL AND title_level IS NOT NULL
    QUALIFY history_id = max(history_id) OVER (PARTITION BY consultant_id, start_date)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY consultant_id ORDER BY start_date)
              - row_number() OVER (PARTITION BY consultant_id, title_level ORDER BY start_date) AS island
    FROM kept
), spells AS (
    SELECT consultant_id, title_level, island, min(start_date) AS valid_from,
           last(event_type ORDER BY start_date) AS last_event,
           last(coalesce(end_date, start_date) ORDER BY start_date) AS last_end,
           first(salary ORDER BY start_date) AS first_salary,
           last(salary ORDER BY start_date) AS last_salary,
           count(*) AS row_count
    FROM islands GROUP BY ALL
)
SELECT consultant_id, (row_number() OVER career)::INT AS spell_no, title_level, valid_from,
       coalesce(lead(valid_from) OVER career - 1,
                CASE WHEN last_event IN ('Attrition', 'Layoff') THEN last_end END) AS valid_to,
       CASE WHEN lead(valid_from) OVER career IS NULL AND last_event IN ('Attrition', 'Layoff')
            THEN last_event END AS exit_type,
       first_salary, last_salary, row_count
FROM spells
WINDOW career AS (PARTITION BY consultant_id ORDER BY valid_from)
