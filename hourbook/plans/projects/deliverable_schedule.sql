WITH RECURSIVE items AS (
    SELECT deliverable_id, project_id, p.planned_start_date, p.planned_end_date,
           (row_number() OVER (PARTITION BY project_id ORDER BY deliverable_id))::INT AS sequence_no,
           greatest(1, (d.planned_hours * 10)::HUGEINT * (p.planned_end_date - p.planned_start_date)
               // sum((d.planned_hours * 10)::HUGEINT) OVER (PARTITION BY project_id))::INT AS duration_days
    FROM deliverable d JOIN project p USING (project_id)
    WHERE d.planned_hours > 0 AND p.planned_end_date >= p.planned_start_date
), chain AS (
    SELECT *, planned_start_date AS scheduled_start,
           least(planned_start_date + duration_days, planned_end_date) AS scheduled_due
    FROM items WHERE sequence_no = 1
    UNION ALL
    SELECT i.*, c.scheduled_due + 1, least(c.scheduled_due + 1 + i.duration_days, i.planned_end_date)
    FROM chain c JOIN items i ON i.project_id = c.project_id AND i.sequence_no = c.sequence_no + 1
)
SELECT deliverable_id, project_id, sequence_no, duration_days, scheduled_start, scheduled_due,
       scheduled_start > scheduled_due AS squeezed_out
FROM chain
