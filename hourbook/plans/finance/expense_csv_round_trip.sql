SELECT coalesce(strftime(expense_date, '%Y-%m'), 'undated') AS year_month, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_amount,
       count(*) FILTER (is_billable) AS billable_rows,
       count(*) FILTER (description IS NULL) AS null_descriptions,
       count(*) FILTER (description = '') AS empty_descriptions,
       coalesce(sum(length(description)), 0)::BIGINT AS description_length
FROM project_expense GROUP BY ALL
