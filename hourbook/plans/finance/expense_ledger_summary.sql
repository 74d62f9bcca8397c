WITH categories AS (
    SELECT project_id, coalesce(nullif(e.category, ''), 'Uncategorized') AS category,
           count(*) AS line_count, sum(amount)::DECIMAL(18, 2) AS total_amount,
           coalesce(sum(amount) FILTER (is_billable), 0)::DECIMAL(18, 2) AS billable_amount,
           coalesce(sum(amount) FILTER (is_billable IS NOT TRUE), 0)::DECIMAL(18, 2) AS non_billable_amount
    FROM project_expense e
    WHERE project_id IS NOT NULL AND amount IS NOT NULL AND expense_date <= DATE '2024-12-31'
    GROUP BY 1, 2
)
SELECT *, (sum(total_amount) OVER whole)::DECIMAL(18, 2) AS project_total,
       (sum(billable_amount) OVER whole)::DECIMAL(18, 2) AS project_billable
FROM categories
WINDOW whole AS (PARTITION BY project_id)
