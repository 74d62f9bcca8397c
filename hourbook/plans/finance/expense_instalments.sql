WITH RECURSIVE entries AS (
    SELECT expense_id, 0 AS entry_no, 0::DECIMAL(18, 2) AS instalment, amount AS remaining_after
    FROM project_expense WHERE amount > 0
    UNION ALL
    SELECT expense_id, entry_no + 1, taken, remaining_after - taken
    FROM (SELECT *, round(remaining_after * [0.5, 0.4, 0.3, 0.1, 1.0][entry_no + 1], 2) AS taken
          FROM entries WHERE entry_no < 5)
)
SELECT * FROM entries WHERE instalment > 0
