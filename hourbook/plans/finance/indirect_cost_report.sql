-- Without the drawn costs. Both expected costs are the same multiple of their mean.
WITH RECURSIVE months AS (
    SELECT month_start, row_number() OVER (ORDER BY month_start) - 1 AS i
    FROM (SELECT unnest(generate_series(
              date_trunc('month', min(planned_start_date)), max(planned_start_date), INTERVAL 1 MONTH
          ))::DATE AS month_start FROM project)
), open_months AS (
    SELECT unit_code, month_start, i = 0 OR last_day(month_start) = opening AS doubles,
           1.005 * CASE unit_code WHEN 2 THEN 0.7 WHEN 3 THEN 1.2 WHEN 4 THEN 0.8 ELSE 1 END
               * (1 + 0.05 * sin(pi() * i / 12)) AS own,
           row_number() OVER (PARTITION BY unit_code ORDER BY month_start) AS n
    FROM (SELECT unit_code, min(planned_start_date) - 30 AS opening
          FROM project WHERE unit_code IS NOT NULL GROUP BY ALL)
    JOIN months ON last_day(month_start) >= opening
), carried AS (
    SELECT *, CASE WHEN doubles THEN 2 * own ELSE own + 0.5 END AS multiple
    FROM open_months WHERE n = 1
    UNION ALL
    SELECT m.*, CASE WHEN m.doubles THEN 2 * m.own ELSE m.own + c.multiple / 2 END
    FROM carried c JOIN open_months m ON m.unit_code = c.unit_code AND m.n = c.n + 1
)
SELECT unit_code, month_start, strftime(month_start, '%b-%y') AS month_label,
       125000 * multiple AS expected_labor, 30000 * multiple AS expected_other
FROM carried
