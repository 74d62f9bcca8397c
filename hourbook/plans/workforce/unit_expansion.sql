-- Without the drawn unit.
WITH RECURSIVE tallies AS (
    SELECT y, (SELECT count(*) FROM consultant WHERE hire_year <= y) AS hired
    FROM range(2015, 2025) t(y)
), openings AS (
    SELECT 2014::BIGINT AS y, 0::BIGINT AS hired, NULL::INT AS opened, [1] AS units
    UNION ALL
    SELECT y, hired, opened, CASE WHEN opened IS NULL THEN units ELSE units || [opened] END
    FROM (
        SELECT t.y, t.hired, o.units,
               CASE WHEN t.hired >= 400 AND NOT list_contains(o.units, 3) THEN 3
                    WHEN t.hired >= 800 AND NOT list_contains(o.units, 4) THEN 4
                    WHEN t.hired >= 200 AND NOT list_contains(o.units, 2) THEN 2 END AS opened
        FROM openings o JOIN tallies t ON t.y = o.y + 1
    )
)
SELECT consultant_id, hire_year, hired AS hired_so_far, opened AS opened_unit,
       array_to_string(list_sort(units), ',') AS open_units
FROM consultant JOIN openings ON y = hire_year
WHERE hire_year >= 2015
