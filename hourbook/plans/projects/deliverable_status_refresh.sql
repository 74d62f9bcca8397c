WITH lines AS (
    SELECT *, sum(hours_worked) OVER (PARTITION BY deliverable_id ORDER BY work_date) AS running
    FROM timesheet WHERE hours_worked IS NOT NULL AND work_date <= DATE '2024-12-31'
), totals AS (
    SELECT deliverable_id, submission_date AS submitted, greatest(planned_hours, 0) AS target,
           coalesce(sum(hours_worked), 0)::DECIMAL(18, 1) AS actual_hours,
           min(work_date) AS actual_start_date,
           min(work_date) FILTER (running >= greatest(planned_hours, 0)) AS reached
    FROM deliverable LEFT JOIN lines USING (deliverable_id)
    GROUP BY ALL
)
SELECT deliverable_id, actual_hours,
       CASE WHEN actual_hours >= target THEN 'Completed'
            WHEN actual_hours > 0 THEN 'In Progress' ELSE 'Not Started' END AS deliverable_status,
       (CASE WHEN actual_hours >= target THEN 100
             WHEN actual_hours > 0 THEN (actual_hours * 1000)::BIGINT // (target * 10)::BIGINT
             ELSE 0 END)::INT AS progress,
       actual_start_date,
       coalesce(submitted, CASE WHEN actual_hours >= target
                                THEN coalesce(reached, DATE '2024-12-31') END) AS submission_date
FROM totals
