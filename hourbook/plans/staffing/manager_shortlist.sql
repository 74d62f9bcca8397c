WITH latest AS (
    SELECT * FROM title_history
    WHERE consultant_id IS NOT NULL AND start_date <= DATE '2024-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY consultant_id ORDER BY start_date DESC, history_id DESC) = 1
), staff AS (
    SELECT * FROM latest
    WHERE title_level BETWEEN 1 AND 6 AND coalesce(event_type, '') NOT IN ('Attrition', 'Layoff')
), current_team AS (
    SELECT * FROM project_team
    WHERE consultant_id IS NOT NULL AND start_date <= DATE '2024-12-31'
      AND (end_date IS NULL OR end_date >= DATE '2024-12-31')
), people AS (
    SELECT CASE WHEN unit_code BETWEEN 1 AND 4 THEN unit_code ELSE 1 END AS unit_code,
           consultant_id, title_level,
           (SELECT count(*) FROM current_team t WHERE t.consultant_id = s.consultant_id)
               AS active_projects
    FROM staff s JOIN consultant USING (consultant_id)
)
SELECT unit_code,
       (row_number() OVER (
           PARTITION BY unit_code ORDER BY active_projects, title_level DESC, consultant_id
       ))::INT AS shortlist_no,
       consultant_id, title_level, active_projects,
       (SELECT count(*) FROM people o
        WHERE o.unit_code = p.unit_code AND o.title_level <= p.title_level
          AND o.consultant_id <> p.consultant_id) AS eligible_staff
FROM people p
WHERE title_level >= 4 AND active_projects < title_level
QUALIFY shortlist_no <= 5
