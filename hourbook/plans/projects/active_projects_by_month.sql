WITH months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(planned_start_date)), max(planned_start_date), INTERVAL 1 MONTH
    ))) AS month_end
    FROM project
), grid AS (
    SELECT month_end, unnest([1, 2, 3, 4]) AS unit_code FROM months
), paired AS (
    SELECT *, actual_start_date <= month_end AND coalesce(actual_end_date >= month_end, true) AS runs
    FROM grid LEFT JOIN project USING (unit_code)
)
SELECT month_end, unit_code,
       count(*) FILTER (month_end BETWEEN planned_start_date AND planned_end_date) AS planned_active,
       count(*) FILTER (runs) AS running,
       count(*) FILTER (runs AND planned_end_date < month_end) AS overdue,
       count(*) FILTER (last_day(actual_start_date) = month_end) AS started,
       count(*) FILTER (last_day(actual_end_date) = month_end) AS ended
FROM paired GROUP BY ALL
