-- Without the prediction.
WITH counted AS (
    SELECT * FROM survey_answer
    WHERE project_id IS NOT NULL AND response_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY project_id, response_id, question_id
        ORDER BY recorded_at DESC, answer_id DESC) = 1
)
SELECT project_id, response_id, TRY_CAST(response_value AS INT) AS outcome_score
FROM counted
SEMI JOIN (FROM counted WHERE question_id IN ('Q3', 'Q4') AND response_value <> '')
    USING (project_id, response_id)
WHERE question_id = 'Q1' AND response_value IN ('1', '2', '3', '4', '5')
  AND recorded_at >= TIMESTAMP '2024-07-01'
