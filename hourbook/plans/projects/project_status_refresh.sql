-- Hours are counted in tenths.
WITH items AS (
    SELECT d.deliverable_id, project_id, (greatest(planned_hours, 0) * 10)::BIGINT AS target,
           (coalesce(sum(hours_worked), 0) * 10)::BIGINT AS worked
    FROM deliverable d
    LEFT JOIN timesheet t ON t.deliverable_id = d.deliverable_id AND work_date <= DATE '2024-12-31'
    GROUP BY ALL
), totals AS (
    SELECT project_id, actual_start_date, coalesce(sum(worked), 0) AS total,
           count(*) FILTER (worked < target) AS unfinished,
           least(99, coalesce(
               sum(target * CASE WHEN worked >= target THEN 100
                                 WHEN worked > 0 THEN 100 * worked // target ELSE 0 END)
               // nullif(sum(target), 0), 0)) AS weighted
    FROM project LEFT JOIN items USING (project_id)
    WHERE project_status = 'In Progress'
       OR project_status = 'Not Started' AND actual_start_date <= DATE '2024-12-31'
    GROUP BY ALL
)
SELECT project_id,
       CASE WHEN total = 0 AND DATE '2024-12-31' - actual_start_date > 120 THEN 'Cancelled'
            WHEN unfinished = 0 OR weighted = 99 THEN 'Completed'
            ELSE 'In Progress' END AS new_status,
       (total::BIGINT * 0.1)::DECIMAL(18, 1) AS actual_hours,
       (CASE WHEN new_status = 'Completed' THEN 100 ELSE weighted END)::INT AS progress,
       CASE WHEN new_status <> 'In Progress' THEN DATE '2024-12-31' END AS actual_end_date
FROM totals
