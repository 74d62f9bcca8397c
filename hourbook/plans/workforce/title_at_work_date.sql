SELECT t.timesheet_id, h.history_id, h.title_level, h.salary,
       h.history_id IS NOT NULL AND coalesce(h.end_date >= t.work_date, true) AS in_force
FROM timesheet t
LEFT JOIN title_history h ON h.consultant_id = t.consultant_id AND h.start_date <= t.work_date
QUALIFY row_number() OVER (
    PARTITION BY t.timesheet_id ORDER BY h.start_date DESC, h.history_id DESC) = 1
