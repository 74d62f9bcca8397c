-- The exact counts, which the sketches give as long as a period has at most 16,384 people.
WITH lines AS (
    SELECT unit_code, consultant_id,
           unnest([strftime(work_date, '%Y-%m'), strftime(work_date, '%Y')]) AS period_label
    FROM timesheet JOIN deliverable USING (deliverable_id) JOIN project USING (project_id)
    WHERE consultant_id IS NOT NULL AND work_date IS NOT NULL AND hours_worked > 0
      AND unit_code IS NOT NULL
)
SELECT unit_code, period_label, count(*) AS line_count,
       count(DISTINCT consultant_id) AS active_consultants
FROM lines GROUP BY ALL
