-- What becomes of the lines when all of them are waiting at the start.
WITH judged AS (
    SELECT *, consultant_id IS NOT NULL AND hours_worked IS NOT NULL
              AND recorded_at::DATE <= current_date + 1
              AND coalesce(recorded_at::DATE - work_date <= 30, false) AS is_counted
    FROM timesheet
), stamps AS (
    SELECT max(recorded_at)::DATE AS recorded_on, count(*) AS lines
    FROM judged
    WHERE is_counted
    GROUP BY consultant_id, work_date
), believed AS (
    SELECT recorded_on
    FROM stamps
    QUALIFY sum(lines) OVER (ORDER BY recorded_on RANGE INTERVAL 30 DAYS PRECEDING) >= 2
), placed AS (
    SELECT *, CASE WHEN NOT is_counted THEN 'set_aside'
                   WHEN (SELECT max(recorded_on) FROM believed) - work_date > 30 THEN 'settled'
                   ELSE 'open' END AS day_status
    FROM judged
)
SELECT consultant_id, work_date, day_status,
       coalesce(sum(hours_worked), 0)::DECIMAL(18, 1) AS total_hours, count(*) AS line_count
FROM placed
GROUP BY ALL
