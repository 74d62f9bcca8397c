WITH fractions AS (
    SELECT d.*, p.price,
           (p.price::DECIMAL(30, 2) * 100)::HUGEINT * (d.planned_hours * 10)::HUGEINT AS n,
           nullif(sum((d.planned_hours * 10)::HUGEINT) OVER (PARTITION BY project_id), 0) AS total
    FROM deliverable d JOIN project p USING (project_id)
    WHERE p.project_type = 'Fixed' AND p.price IS NOT NULL AND d.planned_hours IS NOT NULL
), worth AS (
    -- In whole cents: round half up, then step back where an exact half went to an odd cent.
    SELECT *, (sign(n) * sign(total) * (
               (2 * abs(n) + abs(total)) // (2 * abs(total))
               - ((2 * abs(n)) % (4 * abs(total)) = abs(total))::INT
           ))::DECIMAL(20, 0) * 0.01 AS worth
    FROM fractions
)
SELECT deliverable_id, project_id, worth::DECIMAL(18, 2) AS deliverable_price,
       ((2 * n + sign(n) * 100 * abs(total)) // (200 * total))::DECIMAL(18, 2) AS whole_price,
       (worth + CASE WHEN deliverable_id = max(deliverable_id) OVER whole
                     THEN price - sum(worth) OVER whole ELSE 0 END)::DECIMAL(18, 2) AS balanced_price
FROM worth
WINDOW whole AS (PARTITION BY project_id)
