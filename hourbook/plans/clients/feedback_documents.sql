WITH counted AS (
    SELECT * FROM survey_answer
    WHERE project_id IS NOT NULL AND response_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY project_id, response_id, question_id
        ORDER BY recorded_at DESC, answer_id DESC) = 1
), answers AS (
    SELECT *, CASE WHEN response_value IN ('1', '2', '3', '4', '5') THEN response_value::INT END AS score,
           trim(replace(response_value, '\', ''), '"') AS cleaned
    FROM counted WHERE question_id IN ('Q1', 'Q2', 'Q3', 'Q4')
)
SELECT project_id, response_id, client_id, actual_end_date::VARCHAR AS survey_date,
       max(score) FILTER (question_id = 'Q1') AS outcome_score,
       max(score) FILTER (question_id = 'Q2') AS communication_score,
       ((outcome_score + communication_score) * 0.5)::DECIMAL(2, 1) AS overall_satisfaction,
       max(cleaned) FILTER (question_id = 'Q3') AS liked_best,
       max(cleaned) FILTER (question_id = 'Q4') AS to_improve
FROM answers JOIN project USING (project_id)
WHERE project_status = 'Completed'
GROUP BY project_id, response_id, client_id, actual_end_date
