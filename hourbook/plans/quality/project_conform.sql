SELECT project_id, coalesce(p.project_status, 'Active') AS project_status,
       coalesce(p.created_at, TIMESTAMP '2024-12-31') AS created_at,
       TRY_CAST(p.price AS DECIMAL(10, 2)) AS price,
       TRY_CAST(planned_hours AS DECIMAL(10, 2)) AS plan_hours,
       (p.project_status IS NULL)::INT + (p.created_at IS NULL)::INT AS defaults_applied,
       CASE WHEN client_id IS NULL THEN 'missing_client'
            WHEN project_name IS NULL THEN 'missing_name'
            WHEN project_type IS NULL THEN 'missing_type'
            WHEN length(project_name) > 255 OR length(project_type) > 100
                 OR length(p.project_status) > 100 THEN 'text_too_long'
            WHEN abs(p.price) >= 100000000 OR abs(planned_hours) >= 100000000
                 THEN 'number_too_large' END AS reject_reason
FROM project p
