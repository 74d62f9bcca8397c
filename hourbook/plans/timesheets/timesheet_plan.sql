WITH latest AS (
    SELECT * FROM title_history
    WHERE consultant_id IS NOT NULL AND start_date <= DATE '2024-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY consultant_id ORDER BY start_date DESC, history_id DESC) = 1
), current_team AS (
    SELECT * FROM project_team
    WHERE consultant_id IS NOT NULL AND start_date <= DATE '2024-12-31'
      AND (end_date IS NULL OR end_date >= DATE '2024-12-31')
), members AS (
    SELECT DISTINCT project_id, consultant_id
    FROM current_team JOIN project USING (project_id) WHERE project_status = 'In Progress'
), shares AS (
    SELECT project_id, consultant_id,
           (CASE title_level WHEN 3 THEN 70 WHEN 4 THEN 60 WHEN 5 THEN 55 WHEN 6 THEN 50 ELSE 80 END
            // count(*) OVER (PARTITION BY consultant_id)) * 0.1 AS offer
    FROM members LEFT JOIN latest USING (consultant_id)
), offers AS (
    SELECT *, sum(offer) OVER (PARTITION BY project_id ORDER BY work_date, consultant_id) AS offered
    FROM (SELECT *, make_date(2025, 1, unnest(range(1, 32))) AS work_date FROM shares)
    WHERE isodow(work_date) <= 5
), remaining AS (
    SELECT project_id, deliverable_id, planned_hours - coalesce(sum(hours_worked), 0) AS need
    FROM deliverable LEFT JOIN timesheet USING (deliverable_id)
    WHERE planned_start_date <= DATE '2025-01-01'
    GROUP BY project_id, deliverable_id, planned_hours
), needs AS (
    SELECT *, sum(need) OVER (PARTITION BY project_id ORDER BY deliverable_id) AS needed
    FROM remaining WHERE need > 0
)
SELECT consultant_id, deliverable_id, work_date,
       (least(offered, needed) - greatest(offered - offer, needed - need))::DECIMAL(18, 1)
           AS allocated_hours
FROM offers JOIN needs USING (project_id)
WHERE allocated_hours > 0
