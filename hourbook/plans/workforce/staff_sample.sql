-- Without the drawn people.
WITH strata AS (
    SELECT CASE WHEN unit_code BETWEEN 1 AND 4 THEN unit_code ELSE 1 END AS unit,
           count(*) AS population
    FROM consultant GROUP BY ALL
), quotas AS (
    SELECT *, (SELECT count(*) FROM consultant) // 5 * [6, 1, 2, 1][unit] // 10 AS quota FROM strata
)
SELECT unit AS unit_code, unnest(generate_series(1, least(quota, population))) AS draw_no,
       quota, population
FROM quotas
