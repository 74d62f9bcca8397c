-- Without the risk.
WITH before AS (
    SELECT * FROM title_history
    WHERE consultant_id IS NOT NULL AND start_date < DATE '2024-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY consultant_id ORDER BY start_date DESC, history_id DESC) = 1
)
SELECT consultant_id,
       EXISTS (FROM title_history h WHERE h.consultant_id = b.consultant_id
               AND h.event_type = 'Attrition' AND year(h.start_date) = 2024) AS resigned
FROM before b
WHERE coalesce(event_type, '') NOT IN ('Attrition', 'Layoff')
