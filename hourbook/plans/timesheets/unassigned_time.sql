WITH uncovered AS (
    SELECT d.project_id, t.consultant_id, count(*) AS line_count,
           sum(hours_worked)::DECIMAL(18, 1) AS unassigned_hours,
           min(work_date) AS first_date, max(work_date) AS last_date
    FROM timesheet t JOIN deliverable d USING (deliverable_id)
    WHERE d.project_id IS NOT NULL AND t.consultant_id IS NOT NULL
      AND work_date IS NOT NULL AND hours_worked IS NOT NULL
      AND NOT EXISTS (
          FROM project_team a
          WHERE a.project_id = d.project_id AND a.consultant_id = t.consultant_id
            AND t.work_date BETWEEN a.start_date AND coalesce(a.end_date, DATE '9999-12-31'))
    GROUP BY ALL
)
SELECT *, EXISTS (FROM project_team a
                  WHERE a.project_id = u.project_id AND a.consultant_id = u.consultant_id)
              AS ever_assigned
FROM uncovered u
