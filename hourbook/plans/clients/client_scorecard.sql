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
), opinions AS (
    SELECT client_id, count(*) AS surveys, (sum(score) * 10)::BIGINT AS tenths
    FROM scored JOIN project USING (project_id) GROUP BY ALL
), efforts AS (
    SELECT client_id, sum(hours_worked) AS worked
    FROM timesheet JOIN deliverable USING (deliverable_id) JOIN project USING (project_id)
    GROUP BY ALL
), clients AS (
    SELECT client_id, count(*) AS project_count,
           count(*) FILTER (project_status = 'Completed') AS completed_count,
           count(*) FILTER (project_status = 'Completed' AND actual_end_date <= planned_end_date)
               AS on_time_count,
           coalesce(sum(coalesce(price, estimated_budget)), 0)::DECIMAL(18, 2) AS contract_value
    FROM project WHERE client_id IS NOT NULL GROUP BY ALL
)
SELECT clients.*, coalesce(worked, 0)::DECIMAL(18, 1) AS total_hours,
       coalesce(surveys, 0) AS survey_count,
       ((2 * tenths + surveys) // (2 * surveys) * 0.1)::DECIMAL(2, 1) AS satisfaction,
       rank() OVER (ORDER BY contract_value DESC) AS value_rank
FROM clients LEFT JOIN efforts USING (client_id) LEFT JOIN opinions USING (client_id)
