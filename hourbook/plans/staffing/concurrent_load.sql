WITH usable AS (
    SELECT * FROM project_team
    WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
), changes AS (
    SELECT consultant_id, start_date AS change_date FROM usable
    UNION
    SELECT consultant_id, end_date FROM usable WHERE end_date IS NOT NULL
), counted AS (
    SELECT consultant_id, change_date,
           count(*) FILTER (start_date = change_date) AS started,
           count(*) FILTER (end_date = change_date) AS ended,
           count(*) FILTER (start_date <= change_date)
               - count(*) FILTER (end_date <= change_date) AS open_assignments
    FROM changes JOIN usable USING (consultant_id)
    GROUP BY ALL
)
SELECT *, max(open_assignments) OVER (PARTITION BY consultant_id ORDER BY change_date) AS peak_so_far,
       change_date = max(change_date) OVER (PARTITION BY consultant_id) AS is_latest
FROM counted
