WITH documents AS (
    SELECT project_id, custom_data,
           CASE WHEN json_valid(custom_data) THEN
               CASE WHEN json_type(custom_data) = 'OBJECT' THEN custom_data::JSON END
           END AS doc
    FROM project_document
), documented AS (
    SELECT project_id, 'member' AS kind, member ->> '$' AS item, NULL::DECIMAL(18, 1) AS hours
    FROM (SELECT project_id, unnest(json_extract(doc, '$.team[*]')) AS member FROM documents)
    WHERE json_type(member) = 'VARCHAR'
    UNION
    SELECT project_id, 'deliverable', item,
           CASE WHEN json_type(entry, '$.target_hours') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (entry ->> '$.target_hours')::DECIMAL(18, 1) END
    FROM (SELECT project_id, unnest(json_keys(doc, '$.deliverables')) AS item,
                 unnest(json_extract(doc, '$.deliverables.*')) AS entry
          FROM documents)
), tabled AS (
    SELECT project_id, 'member' AS kind, consultant_id AS item, NULL::DECIMAL(18, 1) AS hours
    FROM project_team WHERE consultant_id IS NOT NULL
    UNION
    SELECT project_id, 'deliverable', deliverable_id::VARCHAR, planned_hours FROM deliverable
)
SELECT project_id,
       CASE WHEN t.item IS NULL THEN kind || '_only_in_document'
            WHEN d.item IS NULL THEN kind || '_only_in_table'
            WHEN d.hours <> t.hours THEN 'target_differs' END AS difference,
       item,
       CASE WHEN d.hours <> t.hours THEN d.hours END AS document_hours,
       CASE WHEN d.hours <> t.hours THEN t.hours END AS table_hours
FROM documented d FULL JOIN tabled t USING (project_id, kind, item)
WHERE difference IS NOT NULL
  AND project_id IN (SELECT project_id FROM documents WHERE doc IS NOT NULL)
