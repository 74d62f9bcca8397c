WITH counted(table_name, column_name, row_count, filled, blank_rows) AS (
    SELECT 'consultant', 'first_name', count(*), count(first_name),
        count(*) FILTER (replace(first_name::VARCHAR, ' ', '') = '') FROM consultant
    UNION ALL SELECT 'title_history', 'consultant_id', count(*), count(consultant_id),
        count(*) FILTER (replace(consultant_id::VARCHAR, ' ', '') = '') FROM title_history
    UNION ALL SELECT 'title_history', 'title_level', count(*), count(title_level),
        count(*) FILTER (replace(title_level::VARCHAR, ' ', '') = '') FROM title_history
    UNION ALL SELECT 'title_history', 'start_date', count(*), count(start_date),
        count(*) FILTER (replace(start_date::VARCHAR, ' ', '') = '') FROM title_history
    UNION ALL SELECT 'payroll', 'consultant_id', count(*), count(consultant_id),
        count(*) FILTER (replace(consultant_id::VARCHAR, ' ', '') = '') FROM payroll
    UNION ALL SELECT 'project', 'client_id', count(*), count(client_id),
        count(*) FILTER (replace(client_id::VARCHAR, ' ', '') = '') FROM project
    UNION ALL SELECT 'project', 'project_name', count(*), count(project_name),
        count(*) FILTER (replace(project_name::VARCHAR, ' ', '') = '') FROM project
    UNION ALL SELECT 'project', 'project_type', count(*), count(project_type),
        count(*) FILTER (replace(project_type::VARCHAR, ' ', '') = '') FROM project
    UNION ALL SELECT 'project', 'project_status', count(*), count(project_status),
        count(*) FILTER (replace(project_status::VARCHAR, ' ', '') = '') FROM project
    UNION ALL SELECT 'deliverable', 'project_id', count(*), count(project_id),
        count(*) FILTER (replace(project_id::VARCHAR, ' ', '') = '') FROM deliverable
    UNION ALL SELECT 'deliverable', 'deliverable_name', count(*), count(deliverable_name),
        count(*) FILTER (replace(deliverable_name::VARCHAR, ' ', '') = '') FROM deliverable
    UNION ALL SELECT 'deliverable', 'due_date', count(*), count(due_date),
        count(*) FILTER (replace(due_date::VARCHAR, ' ', '') = '') FROM deliverable
    UNION ALL SELECT 'billing_rate', 'project_id', count(*), count(project_id),
        count(*) FILTER (replace(project_id::VARCHAR, ' ', '') = '') FROM billing_rate
    UNION ALL SELECT 'billing_rate', 'title_level', count(*), count(title_level),
        count(*) FILTER (replace(title_level::VARCHAR, ' ', '') = '') FROM billing_rate
    UNION ALL SELECT 'billing_rate', 'hourly_rate', count(*), count(hourly_rate),
        count(*) FILTER (replace(hourly_rate::VARCHAR, ' ', '') = '') FROM billing_rate
    UNION ALL SELECT 'timesheet', 'consultant_id', count(*), count(consultant_id),
        count(*) FILTER (replace(consultant_id::VARCHAR, ' ', '') = '') FROM timesheet
    UNION ALL SELECT 'timesheet', 'deliverable_id', count(*), count(deliverable_id),
        count(*) FILTER (replace(deliverable_id::VARCHAR, ' ', '') = '') FROM timesheet
    UNION ALL SELECT 'project_expense', 'project_id', count(*), count(project_id),
        count(*) FILTER (replace(project_id::VARCHAR, ' ', '') = '') FROM project_expense
    UNION ALL SELECT 'project_expense', 'expense_date', count(*), count(expense_date),
        count(*) FILTER (replace(expense_date::VARCHAR, ' ', '') = '') FROM project_expense
    UNION ALL SELECT 'project_expense', 'amount', count(*), count(amount),
        count(*) FILTER (replace(amount::VARCHAR, ' ', '') = '') FROM project_expense
    UNION ALL SELECT 'project_expense', 'description', count(*), count(description),
        count(*) FILTER (replace(description::VARCHAR, ' ', '') = '') FROM project_expense
)
SELECT table_name, column_name, row_count, row_count - filled AS null_rows, blank_rows,
       filled = row_count AS passed
FROM counted
