-- Without the drawn hourly rate.
WITH cards AS (
    SELECT project_id, planned_start_date, unnest([1, 2, 3, 4, 5, 6]) AS title_level
    FROM project WHERE project_type = 'Time and Material' AND planned_start_date IS NOT NULL
), holders AS (
    SELECT planned_start_date, title_level, year(planned_start_date) - hire_year AS experience
    FROM (SELECT DISTINCT planned_start_date FROM cards)
    JOIN title_history ON start_date <= planned_start_date
    JOIN consultant USING (consultant_id)
    QUALIFY row_number() OVER (
        PARTITION BY planned_start_date, consultant_id ORDER BY start_date DESC, history_id DESC) = 1
), fractions AS (
    SELECT project_id, title_level, count(experience) AS holder_count,
           coalesce(avg(experience), 5) AS average_experience,
           10 * greatest(count(experience), 1) AS d, coalesce(sum(experience), 5)::BIGINT AS years
    FROM cards LEFT JOIN holders USING (planned_start_date, title_level)
    GROUP BY ALL
)
SELECT project_id, title_level, holder_count, average_experience,
       (sign(n) * ((2 * abs(n) + d) // (2 * d) - (2 * abs(n) % (4 * d) = d)::INT) * 0.01)::DECIMAL(18, 2)
           AS list_rate
FROM (SELECT *, 100 * [100, 150, 200, 250, 300, 400][title_level] * (d + least(years, d)) AS n
      FROM fractions)
