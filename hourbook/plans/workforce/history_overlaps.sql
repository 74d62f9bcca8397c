WITH usable AS (
    SELECT * FROM title_history
    WHERE consultant_id IS NOT NULL AND start_date IS NOT NULL
      AND (end_date IS NULL OR end_date >= start_date)
)
SELECT r.history_id, r.consultant_id, e.history_id AS earlier_history_id,
       r.start_date AS overlap_start, least(r.end_date, e.end_date) AS overlap_end,
       coalesce(r.event_type IN ('Attrition', 'Layoff'), false) AS is_exit
FROM usable r
JOIN usable e ON e.consultant_id = r.consultant_id
    AND (e.start_date, e.history_id) < (r.start_date, r.history_id)
WHERE e.end_date IS NULL OR e.end_date >= r.start_date
QUALIFY row_number() OVER (
    PARTITION BY r.history_id ORDER BY e.end_date DESC NULLS FIRST, e.start_date, e.history_id) = 1
