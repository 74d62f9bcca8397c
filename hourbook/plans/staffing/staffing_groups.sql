WITH RECURSIVE current_team AS (
    SELECT * FROM project_team
    WHERE consultant_id IS NOT NULL AND start_date <= DATE '2024-12-31'
      AND (end_date IS NULL OR end_date >= DATE '2024-12-31')
), links AS (
    SELECT DISTINCT a.project_id AS near, b.project_id AS far
    FROM current_team a JOIN current_team b USING (consultant_id)
    WHERE a.project_id IS NOT NULL AND b.project_id IS NOT NULL
), reached AS (
    SELECT near AS project_id, near AS origin FROM links GROUP BY near HAVING near = min(far)
    UNION
    SELECT far, origin FROM reached JOIN links ON near = project_id
), labelled AS (
    SELECT project_id, min(origin) AS group_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT project_id) AS group_projects,
           count(DISTINCT consultant_id) AS group_consultants
    FROM labelled JOIN current_team USING (project_id) GROUP BY ALL
)
SELECT project_id, group_id, group_projects, group_consultants
FROM labelled JOIN sizes USING (group_id)
