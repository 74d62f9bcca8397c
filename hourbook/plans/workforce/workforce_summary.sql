WITH known AS (
    SELECT h.* REPLACE (coalesce(title_level, 0) AS title_level),
           CASE WHEN unit_code BETWEEN 1 AND 4 THEN unit_code ELSE 1 END AS unit_code,
           unnest(generate_series(2015, 2024))::INT AS report_year
    FROM title_history h JOIN consultant USING (consultant_id)
), marked AS (
    SELECT *, CASE WHEN year(start_date) = report_year THEN event_type END AS event,
           row_number() OVER (
               PARTITION BY report_year, consultant_id
               ORDER BY start_date DESC, history_id DESC) = 1 AS is_latest
    FROM known WHERE year(start_date) <= report_year
)
SELECT report_year, unit_code, title_level,
       count(*) FILTER (is_latest AND coalesce(event_type, '') NOT IN ('Attrition', 'Layoff')) AS headcount,
       count(DISTINCT consultant_id) FILTER (event = 'Hire') AS hires,
       count(DISTINCT consultant_id) FILTER (event = 'Hire' AND month(start_date) IN (3, 4, 5)) AS spring_hires,
       count(DISTINCT consultant_id) FILTER (event = 'Hire' AND month(start_date) IN (9, 10, 11)) AS fall_hires,
       count(DISTINCT consultant_id) FILTER (event = 'Promotion') AS promotions,
       count(DISTINCT consultant_id) FILTER (event = 'Attrition') AS attritions,
       count(DISTINCT consultant_id) FILTER (event = 'Layoff') AS layoffs
FROM marked
GROUP BY ALL
HAVING headcount + hires + promotions + attritions + layoffs > 0
