WITH standing AS (
    SELECT t.*, coalesce(h.title_level, 1) AS title_level
    FROM project_team t
    LEFT JOIN title_history h ON h.consultant_id = t.consultant_id AND h.start_date <= t.start_date
    WHERE t.project_id IS NOT NULL AND t.consultant_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY t.project_id, t.consultant_id
        ORDER BY t.assignment_id, h.start_date DESC, h.history_id DESC) = 1
), managed AS (
    SELECT *, row_number() OVER (
        PARTITION BY project_id
        ORDER BY team_role IS DISTINCT FROM 'Project Manager', assignment_id) = 1 AS manages
    FROM standing
)
SELECT project_id, consultant_id, title_level,
       CASE WHEN manages THEN 'Project Manager'
            WHEN title_level >= 3 AND row_number() OVER seating <= 4 THEN 'Team Lead'
            ELSE 'Team Member' END AS assigned_role,
       row_number() OVER seating AS seat_no
FROM managed
WINDOW seating AS (PARTITION BY project_id ORDER BY manages DESC, title_level DESC, assignment_id)
