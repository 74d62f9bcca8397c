WITH days AS (
    SELECT d::DATE AS day
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
), idle AS (
    SELECT consultant_id, day FROM title_history
    JOIN days ON day BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
    WHERE consultant_id IS NOT NULL
    EXCEPT
    SELECT consultant_id, day FROM project_team
    JOIN days ON day BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
), runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY consultant_id ORDER BY day))::INT AS run
    FROM idle
)
SELECT consultant_id, min(day) AS bench_from, max(day) AS bench_to,
       (count(*) FILTER (isodow(day) <= 5))::INT AS working_days
FROM runs GROUP BY consultant_id, run
