WITH running AS (
    SELECT deliverable_id, timesheet_id, consultant_id, recorded_at,
           sum(hours_worked) OVER (PARTITION BY deliverable_id ORDER BY recorded_at) AS so_far
    FROM timesheet
    WHERE hours_worked IS NOT NULL AND deliverable_id IS NOT NULL
    QUALIFY timesheet_id = max(timesheet_id) OVER (PARTITION BY deliverable_id, recorded_at)
), spans AS (
    SELECT *, lead(recorded_at) OVER (PARTITION BY deliverable_id ORDER BY recorded_at) AS next_at
    FROM running
    QUALIFY next_at::DATE IS DISTINCT FROM recorded_at::DATE
)
SELECT expense_id, coalesce(so_far, 0)::DECIMAL(18, 1) AS hours_so_far,
       timesheet_id AS last_timesheet_id, consultant_id AS last_consultant_id,
       recorded_at AS last_recorded_at
FROM project_expense AS expense
LEFT JOIN spans
  ON spans.deliverable_id = expense.deliverable_id AND recorded_at::DATE <= expense_date
 AND expense_date < coalesce(next_at::DATE, DATE 'infinity')
