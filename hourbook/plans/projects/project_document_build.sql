WITH current_team AS (
    SELECT * FROM project_team
    WHERE consultant_id IS NOT NULL AND start_date <= DATE '2024-12-31'
      AND (end_date IS NULL OR end_date >= DATE '2024-12-31')
), teams AS (
    SELECT project_id, list(DISTINCT consultant_id ORDER BY consultant_id) AS team
    FROM current_team GROUP BY ALL
), items AS (
    SELECT project_id,
           list({'deliverable_id': deliverable_id, 'target_hours': planned_hours,
                 'due_date': due_date::VARCHAR} ORDER BY deliverable_id) AS deliverables
    FROM deliverable GROUP BY ALL
), spending AS (
    SELECT project_id,
           list({'category': category, 'amount': amount, 'last_date': last_date} ORDER BY category)
               AS expenses
    FROM (SELECT project_id, category, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount,
                 max(expense_date)::VARCHAR AS last_date
          FROM project_expense WHERE category IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT project_id, coalesce(team, []) AS team, coalesce(deliverables, []) AS deliverables,
       coalesce(expenses, []) AS expenses
FROM project
LEFT JOIN teams USING (project_id)
LEFT JOIN items USING (project_id)
LEFT JOIN spending USING (project_id)
