-- Exact for names without spacing marks (as in Indic scripts) or special lower-case forms.
WITH plain AS (
    SELECT *, strip_accents(first_name) AS first_name_plain, strip_accents(last_name) AS last_name_plain,
           regexp_full_match(first_name_plain, '[A-Za-z[:space:]]+') AS first_is_latin,
           regexp_full_match(last_name_plain, '[A-Za-z[:space:]]+') AS last_is_latin
    FROM consultant
), addressed AS (
    SELECT *, lower(concat(
               array_to_string(regexp_extract_all(
                   if(first_is_latin, first_name, first_name_plain), '([^[:space:]])[^[:space:]]*', 1), ''),
               replace(if(last_is_latin, last_name, last_name_plain), ' ', '')
           )) || right(consultant_id, 4) || '@firm.example' AS email
    FROM plain
)
SELECT consultant_id, first_name_plain, last_name_plain,
       (first_is_latin AND last_is_latin) IS TRUE AS is_latin,
       email, count(*) OVER (PARTITION BY email) AS email_count,
       if(a.unit_code BETWEEN 1 AND 4, a.unit_code, 1) AS unit_code,
       (a.unit_code BETWEEN 1 AND 4) IS NOT TRUE AS unit_repaired
FROM addressed a
