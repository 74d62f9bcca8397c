-- Without the copies and the words taken, which follow from hashes.
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized
    GROUP BY source
), levels AS (
    -- The words per unit of weight if the sources that fill up before this one are full.
    SELECT *, (2 * sum(source_size) OVER rest - 0.5 * sum(source_size) OVER ())::DOUBLE
              / sum(weight) OVER rest AS level
    FROM sources
    WINDOW rest AS (ORDER BY source_size / weight DESC)
), targets AS (
    SELECT source, source_size, least(weight * max(level) OVER (), 2 * source_size) AS target
    FROM levels
)
SELECT doc_id, size, source_size, target
FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
