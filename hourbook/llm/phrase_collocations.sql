WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), starts AS (
    SELECT lang, words, size, unnest(range(1, len(words) - size + 2)) AS start
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS size FROM pieces)
), frequent AS MATERIALIZED (
    SELECT lang, size, array_to_string(words[start:start + size - 1], ' ') AS phrase, count(*) AS a
    FROM starts GROUP BY ALL HAVING a >= 100
), cuts AS (
    SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
    FROM frequent AS own
    WHERE NOT EXISTS (
        FROM frequent AS longer
        WHERE longer.lang = own.lang AND longer.size > own.size AND longer.a >= own.a
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))
), scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, head.a AS l, tail.a AS r, n,
           (1000::HUGEINT * cuts.a * n // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM cuts
    JOIN totals ON totals.lang = cuts.lang
    JOIN frequent AS head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN frequent AS tail
      ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
