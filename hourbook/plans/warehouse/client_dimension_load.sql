SELECT project_id, project.client_id, client_name, location_code,
       CASE WHEN location_code BETWEEN 1 AND 10 THEN 'North America'
            WHEN location_code BETWEEN 11 AND 20 THEN 'EMEA'
            WHEN location_code BETWEEN 21 AND 30 THEN 'Central and South America'
            WHEN location_code BETWEEN 31 AND 40 THEN 'Asia Pacific' END AS region,
       CASE WHEN project.client_id IS NULL THEN 'missing_client'
            WHEN client.client_id IS NULL THEN 'unknown_client'
            WHEN location_code IS NULL THEN 'missing_location'
            WHEN location_code NOT BETWEEN 1 AND 40 THEN 'unknown_location'
            ELSE 'ok' END AS link_status
FROM project LEFT JOIN client ON project.client_id = client.client_id
