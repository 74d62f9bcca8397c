SELECT project_id, response_id,
       (row_number() OVER (PARTITION BY project_id, response_id ORDER BY recorded_at, answer_id))::INT
           AS answer_no,
       question_id,
       CASE WHEN question_id IN ('Q1', 'Q2') THEN 'scale'
            WHEN question_id IN ('Q3', 'Q4') THEN 'text' ELSE 'unknown' END AS response_type,
       response_value,
       CASE WHEN response_type = 'scale' AND response_value IN ('1', '2', '3', '4', '5')
            THEN response_value::INT END AS score
FROM (SELECT DISTINCT * FROM survey_answer)
WHERE project_id IS NOT NULL AND response_id IS NOT NULL
