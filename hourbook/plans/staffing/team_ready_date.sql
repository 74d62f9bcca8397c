WITH dated AS (
    SELECT p.project_id, p.planned_start_date, count(DISTINCT t.consultant_id) AS member_count,
           greatest(p.planned_start_date, max(o.end_date) + 1) AS free_date,
           coalesce(max(h.start_date), date_trunc('year', p.planned_start_date)::DATE) AS titles_date
    FROM project p
    LEFT JOIN project_team t USING (project_id)
    LEFT JOIN project_team o ON o.consultant_id = t.consultant_id AND o.project_id <> p.project_id
    LEFT JOIN title_history h ON h.consultant_id = t.consultant_id
        AND year(h.start_date) = year(p.planned_start_date)
    WHERE p.project_status = 'Not Started' AND p.planned_start_date IS NOT NULL
    GROUP BY p.project_id, p.planned_start_date
)
SELECT project_id, member_count, free_date, titles_date,
       greatest(free_date, titles_date) AS ready_date,
       (ready_date - planned_start_date)::INT AS delay_days
FROM dated
