WITH RECURSIVE states AS (
    SELECT consultant_id, y,
           CASE WHEN event_type IN ('Attrition', 'Layoff') THEN 0 ELSE title_level END AS state
    FROM (SELECT *, unnest(generate_series(2015, 2024)) AS y FROM title_history)
    WHERE consultant_id IS NOT NULL AND title_level BETWEEN 1 AND 6 AND year(start_date) <= y
    QUALIFY row_number() OVER (
        PARTITION BY consultant_id, y ORDER BY start_date DESC, history_id DESC) = 1
), moves AS (
    SELECT a.state AS origin, b.state AS destination, count(*) AS people
    FROM states a JOIN states b ON b.consultant_id = a.consultant_id AND b.y = a.y + 1
    WHERE a.state > 0 GROUP BY ALL
), rates AS (
    SELECT origin, destination,
           coalesce(coalesce(people, 0) / sum(people) OVER (PARTITION BY origin),
                    (origin = destination)::INT) AS rate
    FROM (SELECT i // 7 AS origin, i % 7 AS destination FROM range(49) t(i))
    LEFT JOIN moves USING (origin, destination)
), projected AS (
    SELECT 2024 AS plan_year, state AS title_level,
           count(*) FILTER (y = 2024 AND state > 0)::DOUBLE AS expected_people
    FROM range(7) t(state) LEFT JOIN states USING (state) GROUP BY ALL
    UNION ALL
    SELECT plan_year + 1, destination, sum(expected_people * rate)
    FROM projected JOIN rates ON origin = title_level
    WHERE plan_year < 2029 GROUP BY ALL
)
SELECT plan_year, title_level::INT AS title_level, expected_people
FROM projected WHERE plan_year > 2024
