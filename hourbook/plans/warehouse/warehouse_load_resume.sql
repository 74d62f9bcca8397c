WITH feeds AS (
    SELECT 'timesheet' AS source_table, timesheet_id AS id, recorded_at FROM timesheet
    UNION ALL SELECT 'staff_event', event_id, recorded_at FROM staff_event
    UNION ALL SELECT 'survey_answer', answer_id, recorded_at FROM survey_answer
)
SELECT source_table, date_trunc('quarter', recorded_at)::DATE AS batch_start,
       count(*) AS rows_received, count(DISTINCT id) AS rows_stored,
       min(id) AS min_id, max(id) AS max_id
FROM feeds GROUP BY ALL
