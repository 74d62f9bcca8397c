-- Hours are counted in tenths.
WITH items AS (
    SELECT deliverable_id, project_id, submission_date, (planned_hours * 10)::BIGINT AS target,
           (greatest(sum(hours_worked), 0) * 10)::BIGINT AS worked,
           min(work_date) FILTER (hours_worked > 0) AS first_day
    FROM deliverable LEFT JOIN timesheet USING (deliverable_id)
    WHERE planned_hours > 0
    GROUP BY ALL
), totals AS (
    SELECT project_id, sum(target) AS planned, 100 * sum(worked) AS done,
           sum(target * least(100, 100 * worked // target)) AS weighted,
           coalesce(bool_and(worked >= target), false) AS all_complete,
           min(first_day) AS first_work_date, max(submission_date) AS submitted
    FROM project LEFT JOIN items USING (project_id)
    GROUP BY ALL
)
SELECT project_id,
       least(100, coalesce((2 * done + planned) // (2 * planned)
                           - (2 * done % (4 * planned) = planned)::INT, 0))::INT AS hours_progress,
       coalesce((2 * weighted + planned) // (2 * planned), 0)::INT AS weighted_progress,
       all_complete, first_work_date, CASE WHEN all_complete THEN submitted END AS finish_date
FROM totals
