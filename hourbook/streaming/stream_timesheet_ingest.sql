WITH judged AS (
    SELECT coalesce(strftime(work_date, '%Y-%m'), 'undated') AS work_month, hours_worked,
           (work_date IS NOT NULL AND hours_worked IS NOT NULL
            AND consultant_id IN (SELECT consultant_id FROM consultant)
            AND deliverable_id IN (SELECT deliverable_id FROM deliverable)) IS TRUE AS is_good,
           row_number() OVER (PARTITION BY consultant_id, deliverable_id, work_date, hours_worked) AS n
    FROM timesheet
)
SELECT work_month, count(*) FILTER (is_good AND n = 1) AS stored_lines,
       coalesce(sum(hours_worked) FILTER (is_good AND n = 1), 0)::DECIMAL(18, 1) AS stored_hours,
       count(*) FILTER (NOT is_good) AS quarantined_lines,
       count(*) FILTER (is_good AND n > 1) AS dropped_lines
FROM judged GROUP BY ALL
