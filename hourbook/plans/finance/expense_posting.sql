WITH documents AS (
    SELECT project_id, custom_data,
           CASE WHEN json_valid(custom_data) THEN
               CASE WHEN json_type(custom_data) = 'OBJECT' THEN custom_data::JSON END
           END AS doc
    FROM project_document
), entries AS (
    SELECT project_id, unnest(items) AS entry, generate_subscripts(items, 1) AS entry_no
    FROM (SELECT project_id, json_extract(doc, '$.predefined_expenses[*]') AS items FROM documents)
), valid AS (
    SELECT project_id, entry_no::INT AS entry_no,
           TRY_CAST(entry ->> '$.DeliverableID' AS BIGINT) AS deliverable_id,
           TRY_CAST(entry ->> '$.Date' AS DATE) AS expense_date,
           last_day(expense_date) AS posting_date,
           TRY_CAST(entry ->> '$.Amount' AS DECIMAL(18, 2)) AS amount,
           CASE WHEN json_type(entry, '$.Description') = 'VARCHAR' THEN entry ->> '$.Description' END
               AS description,
           CASE WHEN json_type(entry, '$.Category') = 'VARCHAR' THEN entry ->> '$.Category' END
               AS category,
           CASE WHEN json_type(entry, '$.IsBillable') = 'BOOLEAN'
                THEN (entry ->> '$.IsBillable') = 'true' END AS is_billable
    FROM entries JOIN project USING (project_id)
    WHERE project_status IN ('Not Started', 'In Progress')
      AND json_type(entry, '$.Amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(entry, '$.DeliverableID') IN ('BIGINT', 'UBIGINT')
      AND regexp_full_match(entry ->> '$.Date', '\d{4}-\d{2}-\d{2}')
)
SELECT * FROM valid
ANTI JOIN project_expense USING (project_id, deliverable_id, expense_date, amount)
WHERE expense_date <= DATE '2024-12-31'
