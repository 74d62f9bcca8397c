WITH newest AS (
    SELECT * FROM title_history
    WHERE consultant_id IS NOT NULL AND start_date <= DATE '2024-12-31'
    QUALIFY start_date = max(start_date) OVER (PARTITION BY consultant_id)
)
SELECT history_id, consultant_id, start_date, title_level, event_type, salary,
       count(*) OVER person AS tie_count,
       history_id = max(history_id) OVER person AS is_chosen
FROM newest
WINDOW person AS (PARTITION BY consultant_id)
