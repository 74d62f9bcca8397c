WITH latest AS (
    SELECT * FROM title_history
    WHERE consultant_id IS NOT NULL AND start_date <= DATE '2024-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY consultant_id ORDER BY start_date DESC, history_id DESC) = 1
), current_team AS (
    SELECT * FROM project_team
    WHERE consultant_id IS NOT NULL AND start_date <= DATE '2024-12-31'
      AND (end_date IS NULL OR end_date >= DATE '2024-12-31')
), members AS (
    SELECT DISTINCT project_id, consultant_id,
           CASE WHEN title_level BETWEEN 1 AND 6 THEN title_level ELSE 1 END AS held
    FROM current_team LEFT JOIN latest USING (consultant_id)
    WHERE project_id IS NOT NULL
), counted AS (
    SELECT project_id, title_level, count(*) FILTER (held = title_level) AS member_count,
           count(*) AS team_size
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS title_level FROM members)
    GROUP BY ALL
)
SELECT *,
       greatest(1, round_even(team_size * [0.4, 0.3, 0.15, 0.1, 0.04, 0.01][title_level], 0))::BIGINT
           AS target_count,
       greatest(0, target_count - member_count) AS shortfall,
       member_count < CASE WHEN title_level <= 3 THEN 2 ELSE 1 END AS below_minimum
FROM counted
