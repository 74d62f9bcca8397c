-- Without the drawn target hours.
WITH sized AS (
    SELECT project_id, planned_start_date,
           least(12, greatest(1, ceil((planned_end_date - planned_start_date) / 30)))::INT AS duration_months,
           count(DISTINCT consultant_id) AS people
    FROM project LEFT JOIN project_team USING (project_id)
    WHERE planned_start_date IS NOT NULL AND planned_end_date IS NOT NULL
    GROUP BY ALL
), ended AS (
    SELECT * FROM (SELECT *, unnest(range(1, 400))::INT AS days FROM sized)
    WHERE isodow(planned_start_date + days) <= 5
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY days) = 21 * duration_months
)
SELECT project_id, duration_months, planned_start_date + days AS plan_end_date,
       (CASE WHEN duration_months <= 3 THEN least(7, greatest(5, people))
             WHEN duration_months <= 6 THEN least(12, greatest(10, people))
             ELSE least(15, greatest(12, people)) END)::INT AS team_size,
       (days * 5 + 6) // 7 * team_size * 6 AS plan_hours
FROM ended
