WITH grid AS (
    SELECT DISTINCT year(planned_start_date)::INT AS plan_year, unnest([1, 2, 3, 4]) AS unit
    FROM project WHERE planned_start_date IS NOT NULL
), counted AS (
    SELECT *,
           (SELECT count(*) FROM consultant WHERE hire_year <= plan_year AND unit_code = unit) AS staff_count,
           (SELECT greatest(count(*), 1) FROM consultant WHERE hire_year <= plan_year) AS all_staff,
           (SELECT count(*) FROM project
            WHERE year(planned_start_date) = plan_year AND unit_code = unit) AS project_count,
           (SELECT count(*) + 1 FROM project
            WHERE year(planned_start_date) = plan_year AND unit_code BETWEEN 1 AND 4) AS next_total
    FROM grid
)
SELECT plan_year, unit AS unit_code, staff_count, staff_count > 0 AS is_active, project_count,
       staff_count / all_staff AS target_share, project_count / next_total AS current_share,
       target_share - current_share AS share_gap,
       row_number() OVER (
           PARTITION BY plan_year
           ORDER BY staff_count * next_total - project_count * all_staff DESC, unit) = 1
           AS gets_next_project
FROM counted
