WITH documents AS (
    SELECT project_id, custom_data,
           CASE WHEN json_valid(custom_data) THEN
               CASE WHEN json_type(custom_data) = 'OBJECT' THEN custom_data::JSON END
           END AS doc
    FROM project_document
), members AS (
    SELECT project_id, unnest(json_extract(doc, '$.team[*]')) AS member
    FROM documents JOIN project USING (project_id)
    WHERE project_status = 'Not Started' AND actual_start_date <= DATE '2024-12-31'
)
SELECT *, 'Team Member' AS team_role, DATE '2024-12-31' AS start_date
FROM (
    SELECT project_id, member ->> '$' AS consultant_id FROM members WHERE json_type(member) = 'VARCHAR'
    EXCEPT
    SELECT project_id, consultant_id FROM project_team
)
