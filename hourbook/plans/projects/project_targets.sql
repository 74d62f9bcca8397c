-- Without the drawn months. The compounded head count is the exact fraction grown / scale.
WITH RECURSIVE growth AS (
    SELECT unit::INT AS unit_code, 2014 AS plan_year, count(consultant_id) AS staff_target,
           count(consultant_id)::HUGEINT AS grown, 1::HUGEINT AS scale
    FROM range(1, 5) t(unit)
    LEFT JOIN consultant c ON hire_year <= 2015
        AND unit = CASE WHEN c.unit_code BETWEEN 1 AND 4 THEN c.unit_code ELSE 1 END
    GROUP BY unit
    UNION ALL
    SELECT unit_code, plan_year + 1, staff_target * factor // 100, grown * factor, scale * 100
    FROM (SELECT *, [120, 130, 120, 110, 110, 105, 104, 102, 95, 94][plan_year - 2013] AS factor
          FROM growth WHERE plan_year < 2024)
), years AS (
    SELECT *, ((grown + 2 * scale - 1) // (2 * scale))::BIGINT AS year_target
    FROM growth WHERE plan_year >= 2015
)
SELECT unit_code, plan_year, unnest(range(1, 13))::INT AS month_no, staff_target, year_target,
       greatest(5, staff_target // 4 * 11 // 10) AS staff_based_target,
       year_target // 12 AS base_month_target
FROM years
