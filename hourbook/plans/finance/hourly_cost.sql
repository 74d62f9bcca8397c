WITH salaries AS (
    SELECT consultant_id, year(start_date)::INT AS cost_year, avg(salary) AS average_salary
    FROM title_history WHERE salary IS NOT NULL GROUP BY ALL
), paid AS (
    SELECT consultant_id, year(effective_date)::INT AS cost_year, avg(amount::DOUBLE) AS average_pay
    FROM payroll WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT consultant_id, cost_year, average_salary,
       average_salary / 2080 * 1.3 AS salary_hourly_cost,
       average_salary / 12 / 2080 * 1.3 AS monthly_basis_cost,
       coalesce(average_pay, 0) * 12 / 2080 * 1.3 AS payroll_hourly_cost
FROM salaries FULL JOIN paid USING (consultant_id, cost_year)
WHERE consultant_id IS NOT NULL AND cost_year IS NOT NULL
