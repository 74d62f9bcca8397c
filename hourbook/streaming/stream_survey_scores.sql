WITH counted AS (
    SELECT * FROM survey_answer
    WHERE project_id IS NOT NULL AND response_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY project_id, response_id, question_id
        ORDER BY recorded_at DESC, answer_id DESC) = 1
), scored AS (
    SELECT project_id, response_id, sum(response_value::INT) * 0.5 AS score
    FROM counted
    WHERE question_id IN ('Q1', 'Q2') AND response_value IN ('1', '2', '3', '4', '5')
    GROUP BY ALL HAVING count(*) = 2
)
SELECT project_id, count(*) AS survey_count, avg(score::DOUBLE) AS mean_score,
       min(score)::DECIMAL(2, 1) AS lowest_score
FROM scored GROUP BY ALL
