WITH judged AS (
    SELECT timesheet_id,
           min(timesheet_id) OVER (
               PARTITION BY t.consultant_id, t.deliverable_id, work_date, hours_worked) AS original_id,
           CASE WHEN t.consultant_id IS NULL OR t.deliverable_id IS NULL
                     OR work_date IS NULL OR hours_worked IS NULL THEN 'missing_value'
                WHEN c.consultant_id IS NULL THEN 'unknown_consultant'
                WHEN d.deliverable_id IS NULL THEN 'unknown_deliverable'
                WHEN hours_worked <= 0 OR hours_worked > 24 THEN 'bad_hours'
                WHEN isodow(work_date) > 5 THEN 'weekend'
                WHEN original_id < timesheet_id THEN 'duplicate' END AS reject_reason
    FROM timesheet t
    LEFT JOIN consultant c ON c.consultant_id = t.consultant_id
    LEFT JOIN deliverable d ON d.deliverable_id = t.deliverable_id
)
SELECT timesheet_id, reject_reason,
       CASE WHEN reject_reason = 'duplicate' THEN original_id END AS duplicate_of
FROM judged WHERE reject_reason IS NOT NULL
