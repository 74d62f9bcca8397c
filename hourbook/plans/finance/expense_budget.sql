WITH items AS (
    SELECT deliverable_id,
           (coalesce(price, estimated_budget) * 100)::HUGEINT * (d.planned_hours * 10)::HUGEINT AS n,
           100 * sum((d.planned_hours * 10)::HUGEINT) OVER (PARTITION BY project_id) AS total
    FROM deliverable d JOIN project USING (project_id)
    WHERE d.planned_hours > 0 AND coalesce(price, estimated_budget) IS NOT NULL
), budgets AS (
    SELECT deliverable_id, c[1] AS category, c[5] AS is_billable,
           least(c[4], greatest(c[3], ((2 * n * c[2] + total) // (2 * total))::BIGINT * 0.01)
           )::DECIMAL(18, 2) AS budget
    -- Each category with its percentage, lowest and highest budget, and whether it is billable.
    FROM (SELECT *, unnest([
        ('Travel', 15, 1000, 50000, true),
        ('Equipment', 10, 2000, 100000, false),
        ('Software Licenses', 8, 1000, 75000, true),
        ('Training', 5, 500, 25000, true),
        ('Subcontractor Fees', 20, 5000, 200000, true),
        ('Client Entertainment', 3, 200, 10000, false),
        ('Office Supplies', 2, 100, 5000, false),
        ('Telecommunication', 4, 500, 15000, true),
        ('Legal and Professional Fees', 5, 1000, 50000, false),
        ('Miscellaneous', 3, 200, 10000, false)]) AS c FROM items)
)
SELECT deliverable_id, category, b.is_billable, budget,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS spent, spent > budget AS over_budget
FROM budgets b LEFT JOIN project_expense USING (deliverable_id, category)
GROUP BY deliverable_id, category, b.is_billable, budget
