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
), bookings AS (
    SELECT project_id, submission_date AS day, worth AS delivered, 0 AS invoiced FROM worth
    UNION ALL
    SELECT project_id, invoiced_date, 0, worth FROM worth
), months AS (
    SELECT project_id, date_trunc('month', day)::DATE AS month_start,
           sum(delivered)::DECIMAL(18, 2) AS delivered_amount,
           sum(invoiced)::DECIMAL(18, 2) AS invoiced_amount
    FROM bookings WHERE day IS NOT NULL AND delivered + invoiced IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(delivered_amount - invoiced_amount) OVER (
              PARTITION BY project_id ORDER BY month_start))::DECIMAL(18, 2) AS unbilled_amount
FROM months
