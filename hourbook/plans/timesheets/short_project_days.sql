WITH days AS (
    SELECT project_id, consultant_id, work_date, sum(hours_worked) AS worked
    FROM timesheet JOIN deliverable USING (deliverable_id)
    WHERE project_id IS NOT NULL AND consultant_id IS NOT NULL AND work_date IS NOT NULL
    GROUP BY ALL
    HAVING worked > 0
), measured AS (
    SELECT days.*,
           CASE title_level WHEN 1 THEN 4 WHEN 2 THEN 4 WHEN 3 THEN 3 WHEN 4 THEN 2.5 ELSE 2 END
           - worked AS missing
    FROM days LEFT JOIN title_history h
        ON h.consultant_id = days.consultant_id AND start_date <= work_date
    QUALIFY row_number() OVER (PARTITION BY project_id, days.consultant_id, work_date
                               ORDER BY start_date DESC, history_id DESC) = 1
)
SELECT project_id, consultant_id, count(*) AS worked_days,
       count(*) FILTER (missing > 0) AS short_days,
       (sum(missing) FILTER (missing > 0))::DECIMAL(18, 1) AS missing_hours,
       min(work_date) FILTER (missing > 0) AS first_short_date,
       max(work_date) FILTER (missing > 0) AS last_short_date
FROM measured
GROUP BY project_id, consultant_id
HAVING short_days > 0
