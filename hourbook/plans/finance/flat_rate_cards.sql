-- Without the drawn hourly rate.
WITH history_by_day AS (
    SELECT * FROM title_history
    WHERE consultant_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY history_id = max(history_id) OVER (PARTITION BY consultant_id, start_date)
)
SELECT project_id, title_level, count(DISTINCT t.consultant_id) AS member_count,
       ([100, 150, 200, 250, 300, 400][title_level])::DECIMAL(18, 2) AS base_rate
FROM (FROM project_team JOIN project USING (project_id) WHERE project_type = 'Time and Material') t
ASOF JOIN history_by_day h
    ON h.consultant_id = t.consultant_id AND t.planned_start_date >= h.start_date
GROUP BY ALL HAVING title_level BETWEEN 1 AND 6
