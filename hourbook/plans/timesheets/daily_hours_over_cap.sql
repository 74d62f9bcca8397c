WITH history_by_day AS (
    SELECT * FROM title_history
    WHERE consultant_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY history_id = max(history_id) OVER (PARTITION BY consultant_id, start_date)
), totals AS (
    SELECT consultant_id, work_date, sum(hours_worked)::DECIMAL(18, 1) AS total_hours,
           count(*) AS line_count
    FROM timesheet
    WHERE consultant_id IS NOT NULL AND work_date IS NOT NULL AND hours_worked IS NOT NULL
    GROUP BY ALL
)
SELECT t.consultant_id, work_date, title_level,
       (CASE title_level WHEN 3 THEN 7 WHEN 4 THEN 6 WHEN 5 THEN 5.5 WHEN 6 THEN 5 ELSE 8 END
       )::DECIMAL(18, 1) AS daily_cap,
       total_hours, line_count, total_hours - daily_cap AS excess_hours
FROM totals t
ASOF LEFT JOIN history_by_day h ON h.consultant_id = t.consultant_id AND work_date >= start_date
WHERE total_hours > daily_cap
