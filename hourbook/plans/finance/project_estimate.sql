WITH documents AS (
    SELECT project_id, custom_data,
           CASE WHEN json_valid(custom_data) THEN
               CASE WHEN json_type(custom_data) = 'OBJECT' THEN custom_data::JSON END
           END AS doc
    FROM project_document
), entries AS (
    SELECT project_id, unnest(items) AS entry, generate_subscripts(items, 1) AS entry_no
    FROM (SELECT project_id, json_extract(doc, '$.predefined_expenses[*]') AS items FROM documents)
), expenses AS (
    SELECT project_id, sum(amount) AS total, sum(amount) FILTER (is_billable) AS billable
    FROM (SELECT project_id, TRY_CAST(entry ->> '$.Amount' AS DECIMAL(26, 10)) AS amount,
                 json_extract(entry, '$.IsBillable')::VARCHAR = 'true' AS is_billable
          FROM entries WHERE json_type(entry, '$.Amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
    GROUP BY ALL
), titled AS (
    SELECT project_id, project_type, planned_hours, assignment_id, t.consultant_id, title_level,
           year(planned_start_date) AS y, hire_year
    FROM project JOIN project_team t USING (project_id) JOIN consultant USING (consultant_id)
    JOIN title_history h ON h.consultant_id = t.consultant_id AND h.start_date <= planned_start_date
    WHERE hire_year IS NOT NULL AND planned_hours IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY project_id, t.consultant_id
        ORDER BY assignment_id, h.start_date DESC, history_id DESC) = 1
), members AS (
    SELECT *, (SELECT avg(salary) FROM title_history h
               WHERE h.consultant_id = m.consultant_id AND year(h.start_date) = m.y) AS salary,
           [100, 150, 200, 250, 300, 400][title_level]
               * (10 + least(10, y - first_value(hire_year) OVER (
                   PARTITION BY project_id, title_level ORDER BY assignment_id)))
               * CASE WHEN project_type = 'Fixed' THEN 9 ELSE 10 END AS rate_cents
    FROM titled m WHERE title_level BETWEEN 1 AND 6
), labor AS (
    SELECT project_id, count(*) AS member_count, count(*) - count(salary) AS uncosted_members,
           avg(coalesce(salary, 0) * 1.3 / 2080 * planned_hours) AS cost,
           sum(rate_cents * planned_hours) AS fee_cents
    FROM members GROUP BY ALL
), fractions AS (
    SELECT *, member_count::HUGEINT * 10000000000 AS d,
           fee_cents * 100000000 + (coalesce(billable, 0) * 10000000000)::HUGEINT * member_count AS n
    FROM labor LEFT JOIN expenses USING (project_id)
)
SELECT project_id, member_count, uncosted_members, cost + coalesce(total, 0) AS estimated_cost,
       n / d AS estimated_revenue, ((2 * n + sign(n) * d) // (2 * d))::DECIMAL(18, 2) AS quoted_amount
FROM fractions
