WITH documents AS (
    SELECT project_id, custom_data,
           CASE WHEN json_valid(custom_data) THEN
               CASE WHEN json_type(custom_data) = 'OBJECT' THEN custom_data::JSON END
           END AS doc
    FROM project_document
), entries AS (
    SELECT project_id, unnest(items) AS entry, generate_subscripts(items, 1) AS entry_no
    FROM (SELECT project_id, json_extract(doc, '$.predefined_expenses[*]') AS items FROM documents)
), amounts AS (
    SELECT project_id, sum(TRY_CAST(entry ->> '$.Amount' AS DECIMAL(18, 2))) AS amount
    FROM entries WHERE json_type(entry, '$.Amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    GROUP BY ALL
)
SELECT project_id,
       CASE WHEN custom_data IS NULL THEN 'missing' WHEN doc IS NULL THEN 'invalid' ELSE 'ok' END
           AS parse_status,
       CASE WHEN json_type(doc, '$.team') = 'ARRAY'
            THEN json_array_length(doc, '$.team')::INT END AS team_size,
       CASE WHEN json_type(doc, '$.deliverables') = 'OBJECT'
            THEN len(json_keys(doc, '$.deliverables'))::INT END AS deliverable_count,
       CASE WHEN json_type(doc, '$.target_hours') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.target_hours')::DOUBLE END AS target_hours,
       CASE WHEN json_type(doc, '$.target_team_size') IN ('BIGINT', 'UBIGINT')
            THEN (doc ->> '$.target_team_size')::INT END AS target_team_size,
       CASE WHEN json_type(doc, '$.predefined_expenses') = 'ARRAY'
            THEN json_array_length(doc, '$.predefined_expenses')::INT END AS expense_count,
       CASE WHEN expense_count IS NOT NULL
            THEN coalesce(amount, 0)::DECIMAL(18, 2) END AS expense_amount
FROM documents LEFT JOIN amounts USING (project_id)
